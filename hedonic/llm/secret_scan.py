"""Find secrets in texts: known formats, and strings that look random.

Three patterns find credentials of a known form. Every other long run of
token characters goes through a battery of randomness tests for the encoding
its characters suggest: chi-squared uniformity over that alphabet, the number
of runs of one character class, and the serial correlation of neighbouring
characters. A run counts as a secret when ordinary writing would hardly ever
produce its scores, at a false-discovery rate held within each length class
over the whole corpus. Everything is SQL; texts are read once and never
shuffled, only the spans found in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.tables import saved
from hedonic.storage import read_table

#: Known forms in the order that ties are listed: pattern, its group that holds the secret, least length of that.
KNOWN_FORMS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
#: A whole run of token characters, long enough to be tested.
TOKEN_RUN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
RANDOM = "random"
KINDS = {**KNOWN_FORMS, RANDOM: (TOKEN_RUN, 0, 20)}
#: Inferred encodings: the characters of a run and the size of their alphabet; the first that fits counts.
ENCODINGS = (
    ("^[0-9a-f]+$|^[0-9A-F]+$", 16),
    ("^[a-z]+$|^[A-Z]+$", 26),
    ("^[a-z2-7]+$|^[A-Z2-7]+$", 32),
    ("^[a-z0-9]+$|^[A-Z0-9]+$", 36),
    ("^[A-Za-z]+$", 52),
    ("", 64),
)
#: In ordinary writing, the chance that two characters of a word agree, and that neighbours differ in class.
WRITING_COLLISION, WRITING_CHANGE = 0.065, 0.15
FALSE_DISCOVERY_RATE = 0.01
#: Score bins: tenths of -log10 of the chance; the last is open.
LAST_BIN = 300


def find_matches(text: str, pattern: str, group: int) -> Column:
    """The matches of a pattern in a text column, in order: gap (characters since the last match), hit (its length) and value (the group)."""
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(f"""
        if({text} rlike {quoted}, zip_with(
            zip_with(split({text}, {quoted}, -1), regexp_extract_all({text}, {quoted}, 0),
                (gap, hit) -> struct(char_length(gap) as gap, char_length(hit) as hit)),
            regexp_extract_all({text}, {quoted}, {group}),
            (x, value) -> struct(x.gap as gap, x.hit as hit, value as value)), array())""")


def randomness_bin(run: str) -> str:
    """SQL for the score of a run: tenths of -log10 of the chance that ordinary writing looks as random.

    -1 where the run is no sample of its alphabet either: too uneven, or its
    neighbouring characters follow each other.
    """
    alphabet = "case " + " ".join(f"when {run} rlike '{p}' then {n}D" for p, n in ENCODINGS) + " end"
    battery = f"""
        transform(array({run}), v -> struct(
            char_length(v) * 1D as n,
            {alphabet.replace(run, "v")} as alphabet,
            transform(split(v, ''), c -> ascii(c) * 1D) as codes,
            char_length(regexp_replace(v, '[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+', 'x')) as runs))"""
    squares = f"""
        transform({battery}, t -> struct(t.n, t.alphabet, t.runs,
            aggregate(array_distinct(t.codes), 0D, (s, c) -> s + power(size(filter(t.codes, x -> x = c)), 2)) as squares,
            aggregate(t.codes, 0D, (s, c) -> s + c) / t.n as mean, t.codes as codes))"""
    tests = f"""
        transform({squares}, t -> struct(
            t.alphabet * t.squares / t.n - t.n as chi_squared, t.alphabet - 1 as freedom,
            ({WRITING_COLLISION} * t.n * (t.n - 1) - (t.squares - t.n)) / 2
                / (1.5 * sqrt({WRITING_COLLISION} * t.n * (t.n - 1) / 2)) as uniformity,
            (t.runs - 1 - {WRITING_CHANGE} * (t.n - 1)) / sqrt({WRITING_CHANGE * (1 - WRITING_CHANGE)} * (t.n - 1)) as changes,
            sqrt(t.n) * aggregate(
                    zip_with(slice(t.codes, 1, size(t.codes) - 1), slice(t.codes, 2, size(t.codes) - 1), (a, b) -> (a - t.mean) * (b - t.mean)),
                    0D, (s, x) -> s + x)
                / nullif(aggregate(t.codes, 0D, (s, c) -> s + power(c - t.mean, 2)), 0D) as serial))"""
    return f"""
        element_at(transform({tests}, t -> if(
            t.serial is null or abs(t.serial) > 3.3 or t.chi_squared > t.freedom + 4 * sqrt(2 * t.freedom), -1,
            transform(array((t.uniformity + t.changes) / sqrt(2)), z -> cast(least({LAST_BIN}, greatest(0,
                10 * ln(1 + exp(least(700D, 1.5976 * z + 0.070565 * z * z * z))) / ln(10D))) as int))[0])), 1)"""


def discovery_thresholds(counts: list[tuple[int, int, int]], rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """The lowest accepted bin of each length class, by Benjamini and Hochberg's rule over binned chances.

    ``counts`` holds (length class, bin, runs). A class without a discovery is left out.
    """
    thresholds = {}
    for length in {c[0] for c in counts}:
        own = sorted(((b, n) for c, b, n in counts if c == length), reverse=True)
        tested, found = sum(n for _, n in own), 0
        for score, n in own:
            found += n
            if score >= 0 and 10 ** (-score / 10) * tested <= rate * found:
                thresholds[length] = score
    return thresholds


def _spans(found: DataFrame) -> DataFrame:
    """The spans of all matches: row, place (of the kind), kind, start, end and value.

    A running sum over a text's matches gives their positions, in time that
    grows with their number.
    """
    matches = ", ".join(
        f"transform({kind}, (m, i) -> struct({place} as place, '{kind}' as kind, i as number, m.gap as gap, m.hit as hit, m.value as value))"
        for place, kind in enumerate(KINDS)
    )
    rows = found.select("row", F.expr(f"inline(concat({matches}))")).where("hit is not null").repartition("row")
    end = F.sum(F.col("gap") + F.col("hit")).over(Window.partitionBy("row", "place").orderBy("number"))
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("hit"))
    least = F.element_at(F.array(*(F.lit(least) for *_, least in KINDS.values())), F.col("place") + 1)
    return rows.where(F.char_length("value") >= least).select("row", "place", "kind", "start", "end", "value")


def _without_known(spans: DataFrame) -> DataFrame:
    """Drop random runs that overlap a span of a known form."""
    known = F.col("kind") != RANDOM
    of_row = Window.partitionBy("row")  # both frames grow from their beginning, so each takes one pass
    last_end = F.max(F.when(known, F.col("end"))).over(of_row.orderBy("start"))
    next_start = F.min(F.when(known, F.col("start"))).over(of_row.orderBy(F.col("start").desc()))
    marked = spans.withColumn("last_end", last_end).withColumn("next_start", next_start)
    return marked.where(known | ~F.coalesce((F.col("last_end") > F.col("start")) | (F.col("next_start") < F.col("end")), F.lit(False)))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document: doc_id, known and random, two arrays of (start, end, kind) ordered by start.

    ``docs`` needs doc_id and text; other columns are ignored, and a null text
    has no secrets. Spans are in code points with an exclusive end. A random
    run that overlaps a known form is not listed again. Repeated rows are
    scanned on their own, and long texts whole.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = saved(texts.select("row", "doc_id", *(find_matches("text", *form[:2]).alias(kind) for kind, form in KINDS.items())), "secret-matches")

    random = F.col("kind") == RANDOM
    spans = _spans(found).where(~random | F.col("value").rlike("[A-Za-z]"))
    length_class = F.when(random, F.log2(F.col("end") - F.col("start")).cast("int"))
    spans = spans.withColumn("length_class", length_class).withColumn("score", F.when(random, F.expr(randomness_bin("value"))))
    spans = saved(spans.drop("value"), "secret-candidates")
    counts = spans.where(random).groupBy("length_class", "score").count()
    thresholds = discovery_thresholds([tuple(r) for r in counts.collect()])  # at most 31 classes of 302 bins
    accepted = F.lit(False)
    for length, score in thresholds.items():
        accepted = accepted | ((F.col("length_class") == length) & (F.col("score") >= score))

    secrets = _without_known(spans.where(~random | accepted)).groupBy("row").agg(*(
        F.array_sort(F.collect_list(F.when(own, F.struct("start", "place", "end", "kind")))).alias(name) for name, own in (("known", ~random), ("random", random))
    ))
    plain = "coalesce(transform({0}, s -> struct(s.start, s.end, s.kind)), array()) as {0}"
    return found.select("row", "doc_id").join(secrets, "row", "left").select("doc_id", *(F.expr(plain.format(c)) for c in ("known", "random")))


def _listing(spans: str) -> str:
    return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the whole documents table: counts per known form, a digest of the known spans, and all spans."""
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(known, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KNOWN_FORMS),
        F.expr(f"sha2({_listing('known')}, 256)").alias("base_sha256"),
        F.expr(_listing("array_sort(concat(known, random))")).alias("spans"),
    )
