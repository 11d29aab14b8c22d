"""Decide by its URL alone whether a page may enter the corpus.

Rules name a host and the beginning of a path; the longest rule that fits a
URL decides. All other URLs are judged by a logistic regression on hashed
character n-grams of host and path, so that an unknown ``casino-bonus`` host is
recognised by its parts. The regression is trained from a small labelled table.

Everything runs in Spark's own expressions and feature transformers, row by
row, without a shuffle.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.storage import read_table

ALLOW, BLOCK = "allow", "block"
#: Rules as host, slash and the beginning of a path, each with its verdict.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
#: Lengths of the character n-grams and the buckets that they are hashed into.
GRAM_LENGTHS = (3, 4, 5)
HASH_BUCKETS = 1 << 15
#: Strength of the regression's ridge penalty, and the least chance of an unwanted page that blocks it.
PENALTY, THRESHOLD = 0.001, 0.5

#: Sites to learn from, made up to resemble wanted and unwanted ones.
LABELLED_SITES = {
    ALLOW: """
        city-library history-museum gardenpath riverside-post open-lectures mountain-weather familykitchen dailyherald handbook
        university-press woodworkers coastline parliament-records storytime astronomer localhistory public-clinic railway-times
        concerthall oldmaps birdwatch bookseller chess-club cityguide languages farmers-journal teacher statistics-office
        landscapes theatre-review theotherside northernlights thinkingaloud stationmaster research-institute cooking-school
        court-reports cyclingroutes evening-standard philosophy-notes father-and-son weatherstation smallthings nationalpark
        foundation-news bakery-street motherland harbour-view translation winterthur lighthouse education-today sheetmusic
        thereader operations-research health-advice together another-thought brotherhood gathering information-desk
        traditional-crafts school-district observatory community-garden athletics-club mathematics orchestra wintersports
        """,
    BLOCK: """
        casino-royal online-casino lucky-casino casino-jackpot poker-bonus online-poker best-slots free-slots sports-bets
        free-betting bets-online win-jackpot win-prizes win-casino cheap-meds pills-online diet-pills cheap-viagra cheap-pharmacy adult-videos adult-chat adult-dating
        xxx-movies hot-xxx ads-exchange ads-clicks ad-tracker click-track tracking-pixel adserver spam-links spam-blog link-farm
        seo-farm buy-backlinks free-money get-rich-fast payday-loans free-followers replica-watches cracked-software warez-download
        """,
}
#: URLs in which a site's name can stand, so that everything around the names says nothing.
FORMS = ("www.{}.com/en/2041", "m.{}.net/de/page.html", "blog.{}.org/2020/fr", "{}.com/", "www.example.net/es/{}/77")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL; both are empty where it is null or has no ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest of a few hundred rules at most that fits the columns host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        name, slash, beginning = rule.partition("/")
        of_host = (F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))
        found = F.when(of_host & F.startswith("path", F.lit(slash + beginning)), rule).otherwise(found)
    return found


def character_grams() -> Column:
    """The n-grams of the columns host and path, those of either told apart; the ends of a host count as characters."""
    grams = [
        F.transform(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)), lambda gram, kind=kind: F.concat(F.lit(kind), gram))
        for kind, text in (("host ", F.concat(F.lit("."), "host", F.lit("."))), ("path ", F.col("path")))
        for length in GRAM_LENGTHS
    ]
    return F.concat(*grams)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A table of labelled URLs, every site in every form: url and label, which is 1 for unwanted ones."""
    sites = [
        spark.range(1).select(F.explode(F.split(F.lit(" ".join(names.split())), " ")).alias("site"), F.lit(int(verdict == BLOCK)).alias("label"))
        for verdict, names in LABELLED_SITES.items()
    ]
    urls = [F.replace(F.lit(f"http://{form}"), F.lit("{}"), "site") for form in FORMS]
    return sites[0].union(sites[1]).select(F.explode(F.array(*urls)).alias("url"), "label")


def _with_grams(urls: DataFrame) -> DataFrame:
    host, path = host_and_path(F.col("url"))
    return urls.withColumn("host", host).withColumn("path", path).withColumn("grams", character_grams())


def fit(labelled: DataFrame) -> PipelineModel:
    """Train the regression from urls (url) with labels 0 and 1 (label), of which both must occur."""
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True)
    rows = hashing.transform(_with_grams(labelled.select("url", "label"))).select("features", "label").coalesce(1)
    model = LogisticRegression(regParam=PENALTY, maxIter=50, standardization=False).fit(rows)
    return PipelineModel([hashing, model])


def judge(pages: DataFrame, model: PipelineModel, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge each page by its url: page_id, host, path, rule, verdict and score.

    ``pages`` needs page_id and url; other columns are ignored. rule is the
    longest one that fits, else null; then score, the chance of an unwanted
    page, decides. A null url, or one without ``://``, has an empty host and
    path and is judged like a URL without known n-grams. Repeated rows are
    judged alike, and long URLs whole, in time that grows with their length.
    """
    scored = model.transform(_with_grams(pages.select("page_id", "url")).withColumn("rule", fitting_rule(rules)))
    verdict = F.lit(None).cast("string")
    for rule, decided in rules.items():
        verdict = F.when(F.col("rule") == rule, decided).otherwise(verdict)
    score = vector_to_array("probability")[1]
    learned = F.when(score >= THRESHOLD, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce(verdict, learned).alias("verdict"), score.alias("score"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole pages table with a regression trained from the built-in labelled sites."""
    return judge(read_table(spark, data_dir, "pages"), fit(labelled_urls(spark)))
