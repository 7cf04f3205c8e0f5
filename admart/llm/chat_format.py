"""Format conversations for training in windows of a token budget.

A turn is written as ``<role>text</>`` and a line break.  Inside roles and
texts the characters ``\\``, ``<`` and ``>`` are written as ``\\b``, ``\\l`` and
``\\g``, so no text can open or close a turn, and reading restores it.

Running sums of the turns' tokens cut a conversation into windows of whole
turns.  Every window repeats the system turn and the last turns of the window
before it; repeated assistant turns carry no loss, so each is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]
END = "</>\n"
TURN = "struct<at:bigint,role:string,text:string,tokens:bigint,repeated:boolean>"


def _escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", budget: int = 2048, history: int = 256) -> DataFrame:
    """Write conversations as windows: ``conv_col``, ``window``, ``formatted``,
    ``repeated`` (for each turn in it, whether an earlier window has it) and
    ``loss_spans`` (start, end: the characters to learn).

    Tokens are words and punctuation marks.  A window takes the turns that
    start within half of the budget left beside the ``history``, so it keeps to
    the budget unless one turn is longer than that half; no turn is cut.  A
    first turn of role ``system`` opens every window.  Rows are ordered by
    turn, then role and text; repeated rows are turns of their own.  Null roles
    and texts are empty ones.  Other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")).withColumn("tokens", F.regexp_count("text", F.lit(r"\w+|[^\w\s]")).cast("long"))
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    before = F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    room = max((budget - history) // 2, 1)
    placed = rows.select("conv", "role", "text", "tokens", F.row_number().over(in_order).cast("long").alias("at"),
                         F.floor(before / room).alias("window"))
    turn = F.struct("at", "role", "text", "tokens", F.lit(False).alias("repeated")).cast(TURN)
    windows = placed.groupBy("conv", "window").agg(F.sort_array(F.collect_list(turn)).alias("new"))
    by_window = Window.partitionBy("conv").orderBy("window")
    first = F.first(F.col("new")[0]).over(by_window.rowsBetween(Window.unboundedPreceding, 0))
    windows = windows.withColumns({"first": first, "previous": F.lag("new").over(by_window)})

    again = lambda t: F.struct(t["at"], t["role"], t["text"], t["tokens"], F.lit(True)).cast(TURN)
    # Tokens from a turn of the previous window to that window's end.
    rest = lambda t: F.aggregate(F.filter("previous", lambda o: o["at"] >= t["at"]), F.lit(0).cast("long"), lambda s, o: s + o["tokens"])
    is_system = F.col("first")["role"] == "system"
    repeats = F.transform(F.filter("previous", lambda t: (rest(t) <= history) & ~((t["at"] == 1) & is_system)), again)
    system = F.when(is_system, F.array(again(F.col("first")))).otherwise(F.array().cast(f"array<{TURN}>"))
    shown = F.when(F.col("previous").isNull(), F.col("new")).otherwise(F.concat(system, repeats, "new"))
    windows = windows.select("conv", "window", shown.alias("turns"))

    head = lambda t: F.concat(F.lit("<"), _escape(t["role"]), F.lit(">"))
    written = windows.select("conv", "window", F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), _escape(t["text"]).alias("body"), t["repeated"].alias("repeated"),
        ((t["role"] == "assistant") & ~t["repeated"]).alias("learn"))).alias("turns"))
    spans = "array<struct<start:bigint,end:bigint>>"

    def place(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        found = F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct((end + len(END)).alias("at"), F.when(t["learn"], found).otherwise(done["spans"]).cast(spans).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(spans).alias("spans"))
    return written.select(
        F.col("conv").alias(conv_col), "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform("turns", lambda t: t["repeated"]).alias("repeated"),
        F.aggregate("turns", start, place, lambda done: done["spans"]).alias("loss_spans"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: adds ``turns`` (role, text), those that no
    earlier window has, and ``learned``, the unescaped texts under the loss."""
    # Text has no "<" of its own, so each END closes a turn.
    closed = F.filter(F.split("formatted", END), lambda t: t != "")
    turns = F.transform(F.arrays_zip(closed.alias("turn"), F.col("repeated")), lambda t: F.struct(
        _unescape(F.substring_index(F.substring(t["turn"], 2, 2**31 - 1), ">", 1)).alias("role"),
        _unescape(F.substr(t["turn"], F.instr(t["turn"], ">") + 1)).alias("text"), t["repeated"].alias("repeated")))
    learned = F.transform("loss_spans", lambda s: _unescape(
        F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return windows.withColumn("turns", F.filter(turns, lambda t: ~t["repeated"])).withColumn("learned", learned)


def digest_conversations(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digest each conversation as read back from its formatted windows."""
    one = (read_windows(windows).groupBy(conv_col)
           .agg(F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("windows"),
                F.sum(F.length("formatted")).alias("formatted_chars")))
    turns = F.flatten(F.col("windows")["turns"])
    learned = F.array_join(F.flatten(F.col("windows")["learned"]), "")
    listed = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return one.select(conv_col, F.size(turns).cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                      F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
