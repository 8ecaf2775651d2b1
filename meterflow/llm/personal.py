"""Personal data: fixed patterns, and identifiers learned from their context.

Emails, IP addresses, payment cards and phone numbers are found by pattern and
checked (number range, check digit, digit count). They are also seeds for a
bootstrapped search. A cue is the one or two words before a token that end in
a colon, equals or number sign, like ``reach me:``. A token has both cues, the
one word and the two; what a fixed pattern finds there is the token. Cues and the
tokens that follow them form a graph, over which scores spread in rounds. Seeds are
worth one. A cue is worth the mean of the different tokens that follow it; if that is
high and several of them are known, it marks the others as their kind, also where no
fixed pattern fits. Such a found token is worth its best cue's score to other cues,
so it helps to find cues that no seed follows. Cues with the same last word often
stand at the same place, so they never vouch for each other.

Everything is built-in functions. Texts are read once for matches and stay
where they are; matches, a small part of the text, are shuffled by document for
their positions and by cue for the graph. Counts per cue are pre-aggregated.

Defined results: a null text is empty and has no spans; equal rows have equal
spans; positions are characters from 0, ends exclusive; learned spans never
overlap those of the fixed patterns; other columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import row_key
from meterflow.session import scratch_path

KINDS = ("email", "ip", "card", "phone")
# A match may only start at the beginning of its run of characters, or where the
# last match ended; possessive quantifiers then keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match of the kind has, to skip other texts quickly.
MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
CUED = "cued"
_DIGITS = r"\(?[0-9]++(?:[().-]++[0-9]++)*+\)?+(?=[.,;!?)\]\"']*+(?:\s|$))"
#: The token after a cue; its end marks are not part of it. Digits run on over
#: single spaces to further digits, up to an IP address.
CUED_TOKEN = rf"(?<=[:=#][\x20\t])(?:\+?{_DIGITS}(?:\x20(?![0-9]++(?:\.[0-9]++){{3}}){_DIGITS})*+|[^\s]++)"
#: A cue, and the last two words before a token with the space that ends the word
#: before them. Both are matched from the token backwards, in reversed text, so
#: that words of any length are read once.
CUE = r"\A[\x20\t][:=#][^\s:=#][^\s]*+(?:[\x20\t]++[^\s]++)?+"
BEFORE = r"\A[\x20\t][^\s]*+(?:[\x20\t]++[^\s]*+)?+\s?+"
CUE_WORD = r"(?<![^\s])[^\s]++[\x20\t]$"
END_MARKS = r"[.,;!?)\]\"']+$"
#: A cue needs so many known tokens and this score.
MIN_KNOWN = 3
MIN_SCORE = 0.6
ROUNDS = 3


def _luhn(digits: Column) -> Column:
    """The check digit fits; ``digits`` holds 12 to 19 digits."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digit = lambda i: F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                        lambda acc, i: acc + F.when(i % 2 == 1, doubled(digit(i))).otherwise(digit(i)))
    return total % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(True)
    )


def _backwards(text: Column, pattern: str) -> Column:
    """What ``pattern`` finds in the reversed text, the right way round."""
    return F.reverse(F.regexp_extract(F.reverse(text), pattern, 0))


def _matches(kind: str, pattern: str, mark: str) -> Column:
    """Matches of one pattern in order, each with the number of characters
    between it and the last one; for cued tokens also the last words of these."""
    between, found = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    items = F.transform(F.arrays_zip(found.alias("value"), between.alias("gap")), lambda m: F.struct(
        F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"), m["value"].alias("value"),
        (_backwards(m["gap"], BEFORE) if kind == CUED else F.lit("")).alias("before")))
    items = F.filter(items, lambda m: m["value"].isNotNull())
    return F.when(F.contains("text", F.lit(mark)), items) if mark else items


def _located(docs: DataFrame) -> DataFrame:
    """All matches with their positions: id, row, kind, start, end, value, cue."""
    patterns = [(k, PATTERNS[k], MARKS[k]) for k in KINDS] + [(CUED, CUED_TOKEN, "")]
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), row_key().alias("row"), "text").where("text is not null")
    found = F.flatten(F.array(*[F.coalesce(_matches(*p), F.array()) for p in patterns]))
    rows = keyed.select("id", "row", F.posexplode(found).alias("i", "m")).select("id", "row", "i", "m.*")
    rows = rows.repartition("id", "row").dropDuplicates(["id", "row", "i"])
    order = Window.partitionBy("id", "row", "kind").orderBy("i")
    # The words of a cue may be cued tokens themselves, so it can begin two matches back.
    before = F.concat_ws("", F.lag("value", 2).over(order), F.lag("before").over(order), F.lag("value").over(order), "before")
    rows = rows.withColumns({
        "end": F.sum(F.col("gap") + F.length("value")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "cue": F.when(F.col("kind") == CUED, F.lower(_backwards(before, CUE)))})
    return rows.select("id", "row", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "cue")


def _edges(cued: DataFrame, sure: DataFrame) -> DataFrame:
    """The graph: each cue with each different token that follows it, the cue's
    last word, and the kind of a token that a fixed pattern finds."""
    seeds = sure.select("id", "row", "start", F.col("kind").alias("seed"), F.col("value").alias("known"))
    places = cued.join(seeds, ["id", "row", "start"], "left").select(
        F.explode(F.array_distinct(F.array("cue", "word"))).alias("cue"), "word", F.xxhash64(F.coalesce("known", "value")).alias("token"), "seed")
    return places.groupBy("cue", "word", "token").agg(F.max("seed").alias("seed"))


def _scored_cues(edges: DataFrame, found: DataFrame | None) -> DataFrame:
    """Cues that pass, with their kind: the known tokens' mean score over all the
    cue's tokens, where unknown ones count 0."""
    known = edges.where("seed is not null").select("cue", F.col("seed").alias("found_kind"), F.lit(1.0).alias("score"))
    if found is not None:
        elsewhere = edges.where("seed is null").join(found, "token").where("word != found_word")
        known = known.unionByName(elsewhere.groupBy("cue", "token", "found_kind").agg(F.max("score").alias("score")).drop("token"))
    known = known.groupBy("cue", "found_kind").agg(F.sum("score").alias("sum"), F.count("*").alias("n")).where(F.col("n") >= MIN_KNOWN)
    scored = known.join(edges.groupBy("cue").agg(F.count("*").alias("tokens")), "cue").withColumn("score", F.col("sum") / F.col("tokens"))
    best = scored.where(F.col("score") >= MIN_SCORE).groupBy("cue").agg(F.max(F.struct("score", "found_kind")).alias("best"))
    return best.select("cue", "best.*")


def _found_tokens(edges: DataFrame, cues: DataFrame) -> DataFrame:
    """Unknown tokens that passing cues introduce, with the cues' scores. The best
    two last words are enough to tell every cue what the others say."""
    found = edges.where("seed is null").join(cues, "cue").groupBy("token", "found_kind", F.col("word").alias("found_word")).agg(F.max("score").alias("score"))
    order = Window.partitionBy("token", "found_kind").orderBy(F.desc("score"), "found_word")
    return found.withColumn("i", F.row_number().over(order)).where("i <= 2").drop("i")


def _trusted_cues(edges: DataFrame) -> DataFrame:
    """Cues that reliably introduce one kind of identifier: cue, found_kind."""
    cues = _scored_cues(edges, None)
    for _ in range(ROUNDS - 1):
        cues = _scored_cues(edges, _found_tokens(edges, cues))
    return cues.select("cue", "found_kind")


def find_spans(docs: DataFrame) -> DataFrame:
    """Every span of personal data: id and row (of the document), kind, start,
    end, and whether it was learned from its cue."""
    spark = docs.sparkSession
    path = scratch_path(spark, "personal_matches")
    _located(docs).write.parquet(path)
    matches = spark.read.parquet(path)
    sure = matches.where((F.col("kind") != CUED) & _valid(F.col("kind"), F.col("value")))
    cued = matches.where((F.col("kind") == CUED) & (F.col("cue") != "")).select(
        "id", "row", "start", F.regexp_replace("value", END_MARKS, "").alias("value"), "cue", F.regexp_extract("cue", CUE_WORD, 0).alias("word"))
    cued = cued.where("value != ''")
    path = scratch_path(spark, "personal_graph")
    _edges(cued, sure).write.parquet(path)
    graph, path = spark.read.parquet(path), scratch_path(spark, "personal_cues")
    _trusted_cues(graph).write.parquet(path)
    trusted = spark.read.parquet(path)
    # The longer cue says more, so its kind comes first.
    by_word = trusted.select(F.col("cue").alias("word"), F.col("found_kind").alias("word_kind"))
    learned = cued.join(trusted, "cue", "left").join(by_word, "word", "left").select(
        "id", "row", F.coalesce("found_kind", "word_kind").alias("kind"), "start", (F.col("start") + F.length("value")).alias("end"), F.lit(True).alias("learned"))
    spans = sure.select("id", "row", "kind", "start", "end", F.lit(False).alias("learned")).unionByName(learned.where("kind is not null"))
    order = Window.partitionBy("id", "row").orderBy("start", "learned")
    fixed = lambda c: F.when(~F.col("learned"), F.col(c))
    spans = spans.withColumns({
        "reached": F.max(fixed("end")).over(order.rowsBetween(Window.unboundedPreceding, -1)),
        "next": F.min(fixed("start")).over(order.rowsBetween(1, Window.unboundedFollowing))})
    clear = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("next", "end") >= F.col("end"))
    return spans.where(~F.col("learned") | clear).drop("reached", "next")


def spans_by_document(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as doc_id and ``spans``: an array of (start, rank
    of the kind in KINDS, end, kind, learned) in that order."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "learned")
    found = find_spans(docs).groupBy("id", "row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), row_key().alias("row"))
    none = F.expr("cast(array() as array<struct<start: bigint, rank: bigint, end: bigint, kind: string, learned: boolean>>)")
    return keyed.join(found, ["id", "row"], "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, like
    ``[email]``; overlapping spans become one. Other columns stay as they are."""
    spans = find_spans(docs)
    order = Window.partitionBy("id", "row").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
    spans = spans.withColumn("group", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy("id", "row", "group").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind"))
    before = F.coalesce(F.lag("end").over(Window.partitionBy("id", "row").orderBy("start")), F.lit(0))
    cuts = merged.select("id", "row", F.struct("start", "end", "kind", before.alias("before")).alias("cut"))
    cuts = cuts.groupBy("id", "row").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), row_key().alias("row"))
    part = lambda start, end: F.substr("d.text", (start + 1).cast("int"), (end - start).cast("int"))
    head = F.array_join(F.transform("cuts", lambda c: F.concat(part(c["before"], c["start"]), F.lit("["), c["kind"], F.lit("]"))), "")
    tail = part(F.element_at("cuts", -1)["end"], F.length("d.text"))
    text = F.when(F.col("cuts").isNull(), F.col("d.text")).otherwise(F.concat(head, tail))
    joined = keyed.join(cuts, ["id", "row"], "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
