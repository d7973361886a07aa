"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

Speaker markers vary in style, may use an uninformative name, may be missing, and can resemble text inside a turn,
so lines cannot be classified in isolation. A hidden Markov model (HMM) observes each line's marker and shape, and
the most likely state path over the whole transcript determines the turn boundaries and roles.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm import viterbi
from smeltery.llm.columns import NOT_SPACE, let
from smeltery.llm.viterbi import START, HiddenMarkovModel
from smeltery.operators.joins import expand, lookup
from smeltery.session import materialize

# Common speaker names for each role.
ROLE_NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "me", "q", "question"),
    "assistant": ("assistant", "ai", "bot", "agent", "model", "a", "answer"),
}
ROLES = list(ROLE_NAMES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PARTS_PER_BLOCK = 4096

_SPEAKER_PATTERN = r"\p{L}[\p{L}\d]{0,19}(?: [\p{L}\d]{1,19})?"
_TIMESTAMP_PATTERN = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
# Marker styles: special token, heading, bold, square brackets, angle brackets, and a plain colon.
_MARKER_PATTERNS = (
    rf"<\|{_SPEAKER_PATTERN}\|>",
    rf"#{{1,4}} {_SPEAKER_PATTERN}(?::|$)",
    rf"\*\*{_SPEAKER_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_PATTERN}\]:?",
    rf"<{_SPEAKER_PATTERN}>",
    rf"{_SPEAKER_PATTERN}:(?= |$)",
)
# Shapes of the text after a marker: blank, indent/list item/code fence, short, medium. No match means long.
_LINE_SHAPE_PATTERNS = (
    r"^\s*$",
    r"^(?:\s|[-*] |\d+[.)] |```)",
    r"(?s)^.{1,60}$",
    r"(?s)^.{1,240}$",
)
_LAST_CHARACTERS = ("?", ".", ":")
_FEATURE_SIZES = (
    len(_MARKER_PATTERNS) + 1,
    len(ROLES) + 1,
    len(_LINE_SHAPE_PATTERNS) + 1,
    len(_LAST_CHARACTERS) + 1,
)

# The states are START, which also covers blank lines before the first turn, followed by three per role.
_PHASES = _OPENS, _CONTINUES, _PAUSES = range(3)
_ROLE_BY_STATE = np.array([-1, *np.repeat(range(len(ROLES)), len(_PHASES))])
_PHASE_BY_STATE = np.array([_PAUSES, *np.tile(_PHASES, len(ROLES))])


def _extract_marker(line: Column) -> Column:
    return F.regexp_extract(
        line, f"^{_TIMESTAMP_PATTERN}(?:{'|'.join(_MARKER_PATTERNS)}) ?", 0
    )


def _strip_marker(line: Column, marker: Column) -> Column:
    return F.substr(line, F.length(marker) + 1)


def _first_true_index(*conditions: Column) -> Column:
    """Return the 1-based index of the first true condition, or 0 if none is true."""
    return F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(conditions, 1)),
        F.lit(0),
    )


def _with_symbols(lines: DataFrame) -> DataFrame:
    """Add ``symbol``, which encodes the features of ``line`` as a mixed-radix integer over ``_FEATURE_SIZES``."""
    marker = F.col("marker")
    content = F.col("content")
    speaker = F.lower(F.regexp_extract(marker, _SPEAKER_PATTERN, 0))
    features = (
        _first_true_index(*(marker.rlike(pattern) for pattern in _MARKER_PATTERNS)),
        _first_true_index(*(speaker.isin(*names) for names in ROLE_NAMES.values())),
        _first_true_index(
            *(content.rlike(pattern) for pattern in _LINE_SHAPE_PATTERNS)
        ),
        _first_true_index(
            *(content.endswith(character) for character in _LAST_CHARACTERS)
        ),
    )
    symbol = sum(
        feature * math.prod(_FEATURE_SIZES[index + 1 :])
        for index, feature in enumerate(features)
    )
    parsed = lines.withColumn("marker", _extract_marker(F.col("line"))).withColumn(
        "content", _strip_marker(F.col("line"), marker)
    )
    return parsed.withColumn("symbol", symbol)


def _split_lines(text_col: str) -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), r"\r?\n")


def train(turns: DataFrame) -> HiddenMarkovModel:
    """Fit the HMM from counts over labelled turns with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turn numbers must be consecutive, and ``text`` holds the turn's raw transcript lines, including the marker.
    Turns with a null or unknown role are dropped, null text is one blank line, and rows are not deduplicated.
    With empty input, the model relies only on its priors for markers and common speaker names.
    """
    first_state = 1 + len(_PHASES) * (F.array_position(F.lit(ROLES), F.col("role")) - 1)

    def label_lines(lines: Column) -> Column:
        def state_at(i: Column) -> Column:
            phase = (
                F.when(i == 0, _OPENS)
                .when(lines[i].rlike(NOT_SPACE), _CONTINUES)
                .otherwise(_PAUSES)
            )
            return F.when(i >= 0, first_state + phase)

        return F.transform(
            lines,
            lambda line, i: F.struct(
                line, state_at(i - 1), state_at(i), i == F.size(lines) - 1
            ),
        )

    exploded_lines = F.inline(let(_split_lines("text"), label_lines)).alias(
        "line", "previous", "state", "is_last"
    )
    lines = turns.filter(F.col("role").isin(ROLES)).select(
        "conv_id", F.col("turn").cast("bigint"), exploded_lines
    )
    turn_ends = lines.filter("is_last").groupBy(
        "conv_id", (F.col("turn") + 1).alias("turn")
    )
    turn_ends = turn_ends.agg(F.min("state").alias("previous"))
    turn_starts = lines.filter("previous IS NULL").select("conv_id", "turn", "state")
    turn_starts = lookup(
        turn_starts, turn_ends, "conv_id", "turn", defaults={"previous": START}
    )

    transition_counts = np.zeros((len(_ROLE_BY_STATE),) * 2)
    emission_counts = np.zeros((math.prod(_FEATURE_SIZES), len(_ROLE_BY_STATE)))
    for previous, state, count in (
        turn_starts.groupBy("previous", "state").count().collect()
    ):
        transition_counts[previous, state] += count
    for previous, state, symbol, count in (
        _with_symbols(lines).groupBy("previous", "state", "symbol").count().collect()
    ):
        emission_counts[symbol, state] += count
        if previous is not None:
            transition_counts[previous, state] += count
    return HiddenMarkovModel(
        _estimate_transitions(transition_counts),
        _estimate_emissions(emission_counts),
        _PHASE_BY_STATE == _OPENS,
    )


def _to_log_probs(counts: np.ndarray, axis: int) -> np.ndarray:
    probs = counts / counts.sum(axis, keepdims=True)
    return np.log(probs, where=probs > 0, out=np.full(probs.shape, -np.inf))


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed transition log probabilities. A turn can start after any line; only then can the role change."""
    allowed = (_PHASE_BY_STATE == _OPENS) | (_ROLE_BY_STATE[:, None] == _ROLE_BY_STATE)
    return _to_log_probs((counts + 0.5) * allowed, axis=1)


def _estimate_emissions(counts: np.ndarray) -> np.ndarray:
    """Estimate emission log probabilities, assuming that features are independent given the state.

    Small pseudocounts encode priors that training data can override: a marker starts a turn, a common speaker name
    implies its role, system turns use such a name, and pause states emit only blank lines.
    """
    styles, names, shapes, _ = priors = [
        np.full((size, len(_ROLE_BY_STATE)), 0.1) for size in _FEATURE_SIZES
    ]
    is_turn_start = _PHASE_BY_STATE == _OPENS
    is_pause = _PHASE_BY_STATE == _PAUSES
    styles[1:, is_turn_start] = styles[0, ~is_turn_start] = names[0] = names[
        1 + _ROLE_BY_STATE[is_turn_start], is_turn_start
    ] = 5
    names[0, is_turn_start & (_ROLE_BY_STATE == ROLES.index("system"))] = 0.01
    styles[1:, is_pause] = shapes[0, is_pause] = shapes[2:, is_pause] = 0
    feature_values = np.unravel_index(np.arange(len(counts)), _FEATURE_SIZES)
    for table, values in zip(priors, feature_values):
        np.add.at(table, values, counts)
    return sum(
        _to_log_probs(table, axis=0)[values]
        for table, values in zip(priors, feature_values)
    )


def render(role: Column, content: Column) -> Column:
    """Render a turn in the canonical format, escaping delimiters in the content to prevent turn injection."""
    escaped = F.regexp_replace(content, r"<\|(?=im_(?:start|end)\|>)", "< |")
    return F.concat(
        F.lit(TURN_START), role, F.lit("\n"), escaped, F.lit(f"{TURN_END}\n")
    )


def parse(
    transcripts: DataFrame,
    model: HiddenMarkovModel,
    parts_per_block: int = PARTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per parsed turn: ``conv_id``, ``turn`` (0-based), ``role``, ``content`` and ``rendered``.

    ``transcripts`` has ``conv_id``, an integer ``part`` and ``text``. A transcript can be one row or split across rows
    at any line boundaries without affecting the result. A task decodes ``parts_per_block`` part numbers at a time.
    ``content`` excludes the marker and surrounding blank lines. Concatenate ``rendered`` in turn order to get the
    full conversation.

    Rows with a null ``conv_id`` are dropped. A null part sorts first, different texts with the same part are ordered
    by hash, and identical rows are deduplicated. Null text is treated as a blank line, and an all-blank transcript
    yields no turns. Other columns are ignored.
    """
    parts = transcripts.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("part").cast("bigint"), F.lit(-(2**63))).alias("part"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    lines = parts.select(
        "conv_id",
        "part",
        "text_hash",
        F.posexplode(_split_lines("text")).alias("line_no", "line"),
    )
    order_cols = ["part", "text_hash", "line_no"]
    blocks = _with_symbols(lines).groupBy(
        "conv_id", F.expr(f"part div {parts_per_block}").alias("block")
    )
    blocks = materialize(
        blocks.agg(
            F.sort_array(F.collect_set(F.struct(*order_cols, "symbol"))).alias("lines")
        ),
        "lines",
    )

    decoded = viterbi.decode(
        blocks.withColumn("symbols", F.col("lines.symbol")), "conv_id", model
    )
    labels = decoded.select("conv_id", F.inline(F.arrays_zip("lines", "labels")))
    labels = labels.select("conv_id", "lines.*", "labels.*").filter("segments > 0")
    line, state = F.col("line"), F.col("state") - 1
    line_content = (
        F.when(
            state % len(_PHASES) == _OPENS, _strip_marker(line, _extract_marker(line))
        )
        .otherwise(line)
        .alias("said")
    )
    turns = expand(lines, labels, "conv_id", *order_cols).groupBy(
        "conv_id", (F.col("segments") - 1).alias("turn")
    )
    sorted_lines = F.sort_array(F.collect_set(F.struct(*order_cols, line_content)))
    turns = turns.agg(
        F.lit(ROLES)[F.min(state / len(_PHASES)).cast("int")].alias("role"),
        F.btrim(F.array_join(sorted_lines.said, "\n"), F.lit("\n")).alias("content"),
    )
    return turns.withColumn("rendered", render(F.col("role"), F.col("content")))
