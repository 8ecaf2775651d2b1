"""Chat formatting in token-budgeted windows, with built-in functions only.

A conversation becomes one or more windows of whole turns. Prefix sums of the
turns' tokens choose the spans: turns that start in the same stretch of the
running total go together, and a turn longer than a stretch stands alone. Each
window repeats the system turn, whatever its length, and, from its predecessor,
the last few turns as history. The longer the system turn, the shorter the
stretches. Repeated turns are context only: the loss mask covers every assistant
text exactly once.

The template writes a turn as ``[INST]role[/INST]text</s>``. Control strings
inside roles and texts get a ``~`` after their first character, and strings
that already look so get one more, which reading back removes again.

A window with no turn of its own above the stretch stays within the budget. A
system turn that leaves no room for others takes its windows above it; they then
hold as many other turns as without it, so that it is not repeated for each one.
Turn texts are never cut.

Defined results: null roles and texts are empty; rows that repeat a turn are
all kept, in the order of their role and text; a null conv_id is a conversation;
an empty table gives no windows; other columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 2048
HISTORY_TURNS = 2
HISTORY_TOKENS = 256
CHARS_PER_TOKEN = 4
TURN_TOKENS = 8
OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
_CONTROL = r"(/?INST\]|/?s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(~*)" + _CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])~(~*)" + _CONTROL, "$1$2$3")


def _spans(turns: DataFrame, budget: int) -> DataFrame:
    """Each turn with its position, span, and the spans that show it."""
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", F.ceil(F.length("text") / CHARS_PER_TOKEN) + TURN_TOKENS)
    turns = turns.withColumns({"pos": F.row_number().over(order), "system": (F.row_number().over(order) == 1) & (F.col("role") == "system")})
    turns = turns.withColumns({
        "system_tokens": F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))).over(whole), F.lit(0)),
        "tokens": F.when(F.col("system"), 0).otherwise(F.col("tokens"))})
    turns = turns.withColumn("before", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
    # Half of what is left when history and the system turn are in.
    room = budget - HISTORY_TOKENS
    left = F.floor((room - F.col("system_tokens")) / 2)
    turns = turns.withColumn("stretch", F.when(left >= TURN_TOKENS, left).otherwise(room // 2))
    alone = F.col("tokens") > F.col("stretch")
    cell = F.floor(F.col("before") / F.col("stretch"))
    starts = (F.col("pos") == 1) | alone | F.lag(alone).over(order) | (cell != F.lag(cell).over(order))
    turns = turns.withColumn("starts", starts.cast("int"))
    turns = turns.withColumn("span", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    turns = turns.withColumn("spans", F.max("span").over(whole))
    after = Window.partitionBy("conv_id", "span").orderBy("pos").rowsBetween(0, Window.unboundedFollowing)
    turns = turns.withColumns({"left": F.count("pos").over(after), "left_tokens": F.sum("tokens").over(after)})
    recent = (F.col("left") <= HISTORY_TURNS) & (F.col("left_tokens") <= HISTORY_TOKENS) & (F.col("span") < F.col("spans"))
    shown = F.when(F.col("system"), F.sequence("span", "spans")).when(recent, F.array("span", F.col("span") + 1)).otherwise(F.array("span"))
    return turns.select("conv_id", "pos", "role", "text", "span", F.explode(shown).alias("window"))


def format_conversations(turns: DataFrame, budget: int = BUDGET_TOKENS) -> DataFrame:
    """Windows of formatted turns.

    Columns: conv_id, window (from 1), formatted, repeated_turns (at the start
    of the window, without loss), loss (start and length of every part of
    ``formatted`` that is trained on, in characters from 0).
    """
    shown = _spans(turns, budget).withColumns({
        "head": F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(MIDDLE)), "body": escape(F.col("text"))})
    before = Window.partitionBy("conv_id", "window").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(CLOSE)
    shown = shown.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)).cast("long"))
    target = (F.col("role") == "assistant") & (F.col("span") == F.col("window"))
    turn = F.struct(
        "pos", F.concat("head", "body", F.lit(CLOSE)).alias("turn"), (F.col("span") < F.col("window")).alias("repeated"),
        F.when(target, F.struct((F.col("at") + F.length("head")).alias("start"), F.length("body").alias("length"))).alias("loss"))
    windows = shown.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return windows.select(
        "conv_id", "window", F.array_join("turns.turn", "").alias("formatted"),
        F.size(F.filter("turns.repeated", lambda r: r)).alias("repeated_turns"),
        F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """What formatted windows say: per window its own turns (role, text), in
    order, and the texts under the loss mask, all unescaped."""
    parts = F.split("formatted", CLOSE)
    own = F.slice(parts, F.col("repeated_turns") + 1, F.size(parts) - 1 - F.col("repeated_turns"))
    turns = F.transform(own, lambda t: F.struct(
        unescape(F.substr(F.substring_index(t, MIDDLE, 1), F.lit(len(OPEN) + 1))).alias("role"),
        unescape(F.substr(t, F.length(F.substring_index(t, MIDDLE, 1)) + len(MIDDLE) + 1)).alias("text")))
    masked = F.transform("loss", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), masked.alias("targets"), F.length("formatted").alias("formatted_chars"))
