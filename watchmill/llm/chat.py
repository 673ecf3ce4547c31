"""Format conversations as training windows with a token budget.

Each turn is rendered as ``<turn>role<says>text</turn>``. If a role or text contains one of these three markers, a
backslash is inserted after its ``<``, in addition to any backslashes already there. Nothing else is changed, so the
escaping is fully reversible.

Cumulative token counts give each turn an offset in its conversation, and a fixed-stride grid maps offsets to windows.
Every window starts with the system turn and as much history as is allowed. These repeated turns are masked from the
loss, so every assistant text is a training target exactly once.

A typical conversation is shuffled once. Window assignment needs no sequential pass over the turns, so a conversation
that sampling shows is too large for one task is summed in slices and formatted in blocks, with the same result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    first,
    greatest,
    lag,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split_part,
    struct,
    transform,
    when,
    xxhash64,
)

from watchmill.functions.numbers import floor_div
from watchmill.llm.columns import text_or_empty
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import materialize_as_parquet
from watchmill.scaling.windows import SlicedWindow

_OPEN = "<turn>"
_SAYS = "<says>"
_CLOSE = "</turn>"
_MARKER_TAIL = r"\\*+(?:/?turn|says)>"
_TOKENS_PER_FRAME = 4
_BUDGETS_PER_BLOCK = 64
_ORDER = ["turn", "tie_break"]
_SPANS = "array<struct<start:int,end:int>>"


def escape_markers(text: Column) -> Column:
    """Escape the turn markers in ``text`` by inserting a backslash after their ``<``."""
    return regexp_replace(text, f"<(?={_MARKER_TAIL})", r"<\\")


def unescape_markers(text: Column) -> Column:
    """Restore the turn markers escaped by ``escape_markers``."""
    return regexp_replace(text, rf"<\\(?={_MARKER_TAIL})", "<")


def estimate_token_count(text: Column) -> Column:
    """Estimate the subword token count: one per four letters or digits in a word, plus one per symbol."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


@dataclass(frozen=True)
class _WindowGrid:
    """Sliding window layout over token offsets.

    Cell ``k`` spans ``room`` tokens from ``k * stride`` and holds the turns that end in its last ``stride`` tokens.
    """

    budget: int
    history: int

    @property
    def room(self) -> Column:
        return self.budget - col("system_tokens")

    @property
    def overlap(self) -> Column:
        return greatest(least(lit(self.history), floor_div(self.room, 2)), lit(0))

    @property
    def stride(self) -> Column:
        return greatest(self.room - self.overlap, lit(1))

    @property
    def window(self) -> Column:
        """The turn's window, keyed by start offset. A turn that starts before its cell gets its own window."""
        cell = call_function(
            "div", greatest(col("end") - self.overlap - 1, lit(0)), self.stride
        )
        is_standalone = (cell > 0) & (col("start") < cell * self.stride)
        origin = when(is_standalone, col("start")).otherwise(cell * self.stride)
        return struct(origin.alias("origin"), is_standalone.alias("is_alone"))


def _count_turn_tokens(turns: DataFrame, token_count: Column) -> DataFrame:
    role = coalesce("role", lit(""))
    return turns.select(
        "conv_id",
        coalesce(col("conv_id").cast("string"), lit("")).alias("chat"),
        coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("turn"),
        role.alias("role"),
        text_or_empty().alias("text"),
        xxhash64(role, text_or_empty()).alias("tie_break"),
        (greatest(token_count.cast("bigint"), lit(0)) + _TOKENS_PER_FRAME).alias(
            "tokens"
        ),
    )


def _system_tokens_sort_key() -> Column:
    """Build a sort key whose minimum per conversation holds the leading system turn's token count, or 0 if none."""
    return struct(
        *_ORDER,
        when(col("role") == "system", col("tokens")).otherwise(0).alias("tokens"),
    )


def _assign_windows(cumulative_df: DataFrame, grid: _WindowGrid) -> DataFrame:
    """Derive each turn's ``number``, ``start``, ``end`` and ``window``. Offsets are measured after the system turn."""
    end = col("total") - col("opening.tokens")
    return cumulative_df.select(
        "conv_id",
        "chat",
        "role",
        "text",
        (col("count") - 1).alias("number"),
        (end - col("tokens")).alias("start"),
        end.alias("end"),
        col("opening.tokens").alias("system_tokens"),
    ).withColumn("window", grid.window)


def _assign_single_block(df: DataFrame, grid: _WindowGrid) -> DataFrame:
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregates = {
        "count": count("*"),
        "total": F.sum("tokens"),
        "opening": F.min(_system_tokens_sort_key()),
    }
    assigned_df = _assign_windows(
        df.withColumns(
            {name: expr.over(running_window) for name, expr in aggregates.items()}
        ),
        grid,
    )
    return assigned_df.withColumns({"block": lit(0), "home": lit(0)})


def _assign_multiple_blocks(slices: SlicedWindow, grid: _WindowGrid) -> DataFrame:
    """Assign each turn of a large conversation to its ``home`` block and to blocks that may need it as context."""
    sums = {"count": lit(1), "total": col("tokens")}
    cumulative_df = slices.with_running(
        slices.rows.filter(slices.is_cut_up),
        sums,
        minima={"opening": _system_tokens_sort_key()},
    )
    block_size = _BUDGETS_PER_BLOCK * grid.budget
    home_block = col("home")
    is_system = col("end") == 0
    assigned_df = materialize_as_parquet(
        _assign_windows(cumulative_df, grid).withColumn(
            "home", floor_div(col("window.origin"), block_size)
        ),
        "turns",
    )
    last_block = greatest(
        home_block, floor_div(col("start") + grid.overlap, block_size)
    )
    non_system_df = assigned_df.filter(~is_system).withColumn(
        "block", explode(sequence(home_block, last_block))
    )
    blocks = assigned_df.select("chat", home_block.alias("block")).distinct()
    return non_system_df.unionByName(
        lookup_join(blocks, assigned_df.filter(is_system), "chat")
    ).repartition("conv_id", "block")


def _windows(turns: DataFrame, grid: _WindowGrid) -> DataFrame:
    """Collect each window's new (``fresh``) and context (``repeated``) turns. History spans at most two windows."""
    new_turns = col("fresh")
    ordered_window = Window.partitionBy("conv_id", "block").orderBy("window")
    turn_struct = struct("number", "start", "end", "role", "text")
    start = new_turns[0]["start"]
    end = element_at(new_turns, -1)["end"]
    context_columns = {
        "system": first(F.filter(new_turns, lambda turn: turn["end"] == 0)).over(
            ordered_window
        ),
        "history": concat(
            *(
                coalesce(lag(new_turns, offset).over(ordered_window), array())
                for offset in (2, 1)
            )
        ),
        "since": greatest(start - grid.overlap, end - grid.room, lit(0)),
    }
    system = F.filter("system", lambda _: start >= 0)
    history = F.filter("history", lambda turn: turn["start"] >= col("since"))
    return (
        turns.groupBy("conv_id", "block", "window", "home", "system_tokens")
        .agg(sort_array(collect_list(turn_struct)).alias("fresh"))
        .withColumns(context_columns)
        .filter(col("home") == col("block"))
        .select("conv_id", new_turns, concat(system, history).alias("repeated"))
    )


def _render_windows(windows: DataFrame, target_role: str, budget: int) -> DataFrame:
    def format_turn(turn: Column, index: Column) -> Column:
        return struct(
            concat(lit(_OPEN), escape_markers(turn["role"]), lit(_SAYS)).alias("head"),
            escape_markers(turn["text"]).alias("body"),
            ((index >= size("repeated")) & (turn["role"] == target_role)).alias(
                "is_target"
            ),
        )

    def accumulate_loss_spans(acc: Column, part: Column) -> Column:
        start = acc["length"] + length(part["head"])
        end = start + length(part["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(part["is_target"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((end + len(_CLOSE)).alias("length"), spans.alias("spans"))

    initial_value = struct(lit(0).alias("length"), array().cast(_SPANS).alias("spans"))
    rendered_turns = transform(
        "parts", lambda part: concat(part["head"], part["body"], lit(_CLOSE))
    )
    turns = concat("repeated", "fresh")
    n_tokens = aggregate(
        turns,
        lit(0).cast("bigint"),
        lambda acc, turn: acc + turn["end"] - turn["start"],
    )
    return windows.withColumns(
        {"parts": transform(turns, format_turn), "n_tokens": n_tokens}
    ).select(
        "conv_id",
        col("fresh")[0]["number"].alias("first_turn"),
        size("repeated").alias("repeated_turns"),
        array_join(rendered_turns, "").alias("text"),
        aggregate("parts", initial_value, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
        "n_tokens",
        (col("n_tokens") > budget).alias("over_budget"),
    )


def format_chats(
    turns: DataFrame,
    budget: int = 1_024,
    history: int = 256,
    token_count: Column | None = None,
    target_role: str = "assistant",
) -> DataFrame:
    """Split the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into one row per window.

    * ``conv_id`` and ``first_turn``: the zero-based index of the window's first new turn, which orders the windows.
    * ``text``: the rendered window. Its first ``repeated_turns`` turns are context from earlier windows: the system
      turn, if the conversation starts with one, and the latest complete turns totalling at most ``history`` tokens.
    * ``loss_spans``: (start, end) code point offsets of the escaped text of each new ``target_role`` turn.
    * ``n_tokens`` and ``over_budget``. Turns are never split, so one that does not fit alongside the system turn gets
      its own window with this flag set. All other windows stay within ``budget``.

    ``token_count`` counts the tokens in a turn's text (default: ``estimate_token_count``); four are added for markup.

    Null texts and roles are treated as empty. Null turn numbers sort last, and rows with a null ``conv_id`` form one
    conversation. Ties on turn number are broken by a hash of role and text, and duplicate rows are separate turns.
    Other columns are ignored, and empty input returns an empty result.
    """
    if budget < 1 or not 0 <= 2 * history <= budget:
        raise ValueError(
            "The budget must be positive, and the history may take at most half of it."
        )
    grid = _WindowGrid(budget, history)
    counted_df = _count_turn_tokens(
        turns,
        estimate_token_count(text_or_empty()) if token_count is None else token_count,
    )
    slices = SlicedWindow(counted_df, "chat", _ORDER)
    windows = _windows(
        _assign_single_block(counted_df.filter(~slices.is_cut_up), grid), grid
    )
    if slices.cut_count:
        windows = windows.unionByName(
            _windows(_assign_multiple_blocks(slices, grid), grid)
        )
    return _render_windows(windows, target_role, budget)


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of unescaped (role, text) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        role, content = (
            unescape_markers(split_part(raw_turn, lit(_SAYS), lit(part_num)))
            for part_num in (1, 2)
        )
        return struct(role.alias("role"), content.alias("text"))

    return transform(
        regexp_extract_all(text, lit(f"(?s){_OPEN}(.*?){_CLOSE}"), 1), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape_markers(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
