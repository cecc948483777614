"""URL filters: host and path rules, and a logistic regression on character n-grams for all other URLs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimdesk.llm.words import string_bytes, windows

SLOTS = 1 << 16
GRAMS = (3, 4, 5)
#: Log odds from which the model blocks: about three to one.
BLOCK_ABOVE = 1.1
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host and beginning of the path, verdict); the longest rule that fits a URL decides.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Invented URLs of kinds that a text corpus should leave out.
BLOCKED = (
    "big-casino.example.com/play", "online-casino-bonus.example.org/en", "slots-jackpot.example.net/win",
    "poker-room.example.com/bonus", "sports-bets.example.org/odds", "bets-today.example.com/free",
    "lottery-win.example.net/now", "cheap-viagra.example.com/buy", "pills-online.example.org/order",
    "discount-pills.example.com/shop", "diet-pills-now.example.net/offer", "payday-loans.example.com/apply",
    "quick-loans.example.org/cash", "easy-money.example.net/earn", "get-rich-fast.example.com/crypto",
    "xxx-videos.example.com/hot", "adult-cams.example.net/live", "hot-singles.example.org/meet",
    "sexy-dating.example.com/chat", "replica-watches.example.com/sale", "fake-rolex.example.net/buy",
    "free-warez.example.org/crack", "keygen-crack.example.com/download", "torrent-movies.example.net/free",
    "buy-followers.example.com/cheap", "win-free-phone.example.org/claim", "miracle-cure.example.com/order",
    "seo-backlinks.example.net/buy", "casino-win-money.example.org/slots", "free-spins-casino.example.com/go",
    "cheap-meds.example.com/order", "pills-cheap-store.example.org/buy", "no-prescription-pills.example.net/cheap",
    "ads-server.example.com/click", "banner-ads.example.org/serve", "click-track.example.net/pixel", "ad-tracker.example.com/id",
    "pixel-tracking.example.org/ads", "link-farm.example.com/links", "spam-links.example.net/page", "spam-blog.example.org/seo",
    "spam-pages.example.com/farm")
#: Invented URLs of kinds that may stay.
ALLOWED = (
    "www.city-library.example.org/en/catalogue", "blog.gardening.example.com/en/tomatoes", "news.harbour.example.com/de/2024",
    "docs.compiler.example.org/en/manual", "www.university.example.net/fr/cours", "m.weather.example.com/es/madrid",
    "museum.example.org/en/exhibitions", "www.theatre.example.net/de/programm", "blog.cycling.example.org/en/routes",
    "recipes.example.com/fr/soupe", "www.hospital.example.org/en/visitors", "forum.astronomy.example.net/en/12",
    "wiki.history.example.org/es/roma", "www.school.example.com/en/timetable", "m.trains.example.net/de/fahrplan",
    "research.example.org/en/papers/8123", "blog.travel.example.com/fr/bretagne", "www.council.example.net/en/minutes",
    "archive.example.org/en/3948.html", "support.printer.example.com/en/201", "www.orchestra.example.org/de/konzerte",
    "photos.birds.example.net/en/heron", "blog.teacher.example.com/es/lectura", "www.farm.example.org/en/5127",
    "standards.example.net/en/4711.html", "m.newspaper.example.com/fr/9034", "www.thelanguage.example.org/en/grammar",
    "statistics.example.net/de/6172", "blog.notion.example.com/en/7350/", "www.another.example.org/en/1882",
    "m.theses.example.org/en/2019", "farmers.example.com/en/barley",
    "harbour.example.com/en/412", "meadow.example.com/de/88", "thimble.example.org/fr/5", "w.example.com/en/2", "together.example.com/en/77",
    "athens.example.com/es/atenas", "mother.example.net/en/3", "thunder.example.com/fr/1", "m.leather.example.com/en/9",
    "www.farmer.example.com/en/wheat", "track-and-field.example.org/en/results", "pillow.example.com/en/sizes",
    "ought.example.com/de/4", "thousand.example.com/en/6", "blog.earth.example.com/de/15", "trainspotting.example.com/en/31")


#: Labelled URLs that the model is fitted on, at most; more are left out by a hash of the URL.
LABELLED_URLS = 100_000
#: Every labelled host is also learned between these, so that ordinary first names and paths speak for neither side.
PLAIN_PARTS = (("", ""), ("www.", "/en/1203"), ("m.", "/de/77/"), ("", "/fr/5.html"), ("blog.", "/es/3104"), ("www.", "/en/8962"))


def example_labels(spark: SparkSession) -> DataFrame:
    """The invented URLs as a labelled table: url, blocked."""
    return spark.createDataFrame([(f"http://{url}", urls is BLOCKED) for urls in (BLOCKED, ALLOWED) for url in urls],
                                 "url string, blocked boolean")


def url_model(labels: DataFrame) -> np.ndarray:
    """The weights learned from a table of labelled URLs (url, blocked); rows without either are left out."""
    rows = labels.filter("url IS NOT NULL AND blocked IS NOT NULL").select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "blocked")
    chosen = rows.orderBy(F.xxhash64("host", "path"), "host", "path").limit(LABELLED_URLS).collect()
    blocked, allowed = (tuple(address for r in chosen if r.blocked == wanted
                              for address in (r.host + r.path, *(first + r.host + path for first, path in PLAIN_PARTS))) for wanted in (True, False))
    return train_url_model(blocked, allowed)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, CAPITALS, SMALL)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule whose host equals or contains the URL's host and whose path begins the URL's path."""
    chosen = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def gram_slots(addresses: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of each address and the row each belongs to; each counts once a row."""
    data, at = string_bytes(pa.array([f"^{a}$" for a in addresses], pa.string()))
    row = np.repeat(np.arange(len(addresses)), np.diff(at))
    keys = []
    for n in GRAMS:
        if len(data) >= n:
            inside = row[:len(row) - n + 1] == row[n - 1:]
            slot = (windows(data.astype(np.uint64), n) & np.uint64(SLOTS - 1)).astype(np.int64)
            keys.append((row[:len(row) - n + 1] * SLOTS + slot)[inside])
    found = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return found // SLOTS, found % SLOTS


def train_url_model(blocked: tuple[str, ...], allowed: tuple[str, ...],
                    steps: int = 1000, rate: float = 0.005, decay: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last being the constant; high scores speak for block."""
    row, slot = gram_slots([*blocked, *allowed])
    wanted = np.array([1.0] * len(blocked) + [0.0] * len(allowed))
    weights = np.zeros(SLOTS + 1)
    for _ in range(steps):
        score = np.bincount(row, weights[slot], len(wanted)) + weights[-1]
        error = wanted - 1 / (1 + np.exp(-score))
        weights[:-1] += rate * (np.bincount(slot, error[row], SLOTS) - decay * weights[:-1])
        weights[-1] += rate * error.sum()
    weights[-1] = min(weights[-1], -0.5)  # an address that says nothing is allowed
    return weights


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES,
               weights: np.ndarray | None = None) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL.

    A null URL, or one without ``://``, has an empty host and path and no
    rule. Where no rule fits, the model decides; score is its log odds for
    block; ``url_model`` learns its weights from other labels than the invented
    ones. Repeated rows give repeated results; extra columns are ignored.
    """
    weights = url_model(example_labels(pages.sparkSession)) if weights is None else weights

    @F.pandas_udf(T.DoubleType())
    def score(host: pd.Series, path: pd.Series) -> pd.Series:
        row, slot = gram_slots((host + path).tolist())
        return pd.Series(np.bincount(row, weights[slot], len(host)) + weights[-1])

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = (parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
              .withColumn("score", score("host", "path")))
    by_rule = F.create_map(*(F.lit(x) for rule in rules for x in rule))[F.col("rule")] if rules else F.lit(None)
    by_model = F.when(F.col("score") > BLOCK_ABOVE, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(by_rule, by_model))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page in the pages table."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
