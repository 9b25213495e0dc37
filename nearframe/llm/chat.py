"""Format conversations as training text with a loss mask, using only Spark SQL.

A ``ChatTemplate`` defines the turn delimiters, the roles to train on, and a finite-state machine
of allowed role transitions. A single fold over the turns runs the state machine and emits the
segments. Conversations with an invalid turn order are still formatted, but flagged.

Conversations are formatted in *parts* of at most ``turns_per_part`` turns, so that no task has to
hold a very long one in memory; nearly all have a single part. A part is a range of that many turn
numbers (``stretch``), or a split (``piece``) of a range that is oversized because of duplicate or
null turn numbers. Each part's state transition table (``effect``) is computed from its roles alone.
The tables are composed in a tree to find the entry state of each part.

The input has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``. A null text
or role is treated as empty, and texts are never truncated. Null turn numbers sort last. Ties are
broken by role and text, and duplicate rows are kept as separate turns. Rows with a null id form one
conversation. Empty input yields empty output, and no other columns are read.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe.llm.documents import text_or_empty
from nearframe.operators.sizing import broadcast_if_small
from nearframe.operators.skew import with_position
from nearframe.session import ObservedMetrics, materialize

TURNS_PER_PART = 256
# Maps state -> allowed role -> next state. The first entry is the initial state.
ROLE_TRANSITIONS = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}

_ESCAPE = "\\"
_REJECTED, _START = 0, 1
_LAST_PART = 2**63 - 1
# ``chat`` wraps the id in a struct to make joins on it null-safe.
_TURN_RANGE_KEYS = ["chat", "stretch"]
_PART_KEYS = [*_TURN_RANGE_KEYS, "piece"]
_CHAIN_COLUMNS = ["part", "n_parts", "entry_state", "last_state"]
_SEGMENT_TYPE = "struct<text: string, start: int, length: int, loss: boolean>"
_ACCUMULATOR_TYPE = (
    f"struct<state: int, first_fault: int, segments: array<{_SEGMENT_TYPE}>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``separator``, text, ``closing`` and ``gap``.

    Within roles and texts, backslashes and control strings are escaped as a backslash followed by a
    numeric code. This prevents text from injecting another turn, and is fully reversible.

    Attributes:
        reserved: Additional control strings, such as a tokenizer's special tokens.
        learnt_roles: Roles whose text is included in the loss.
        learn_closing: Also include their closing markers in the loss, so the model learns to stop.
        transitions, final_states: The state machine's transition table and accepting states.
    """

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"
    gap: str = "\n"
    reserved: Sequence[str] = ()
    learnt_roles: Collection[str] = ("assistant",)
    learn_closing: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    final_states: Collection[str] = ("answered",)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^\\0-9][^\\]*", control) for control in self._controls[1:]
        ):
            raise ValueError(
                "A marker cannot be empty, hold a backslash or begin with a digit."
            )
        other_markers = [
            marker for marker in (self.opening, self.separator, self.gap) if marker
        ]
        pairs = [(self.closing, marker) for marker in (self.closing, *other_markers)]
        has_nested_marker = any(
            self.closing in marker or marker in self.closing for marker in other_markers
        )
        if has_nested_marker or any(
            _has_affix_overlap(*pair)
            for pair in (*pairs, (self.separator, self.separator))
        ):
            raise ValueError(
                "The markers overlap, so the ends of roles or texts would be unclear."
            )
        target_states = {
            state
            for role_transitions in self.transitions.values()
            for state in role_transitions.values()
        }
        if (
            unknown_states := target_states.union(self.final_states)
            - self.transitions.keys()
        ):
            raise ValueError(
                f"The transitions lack the states {sorted(unknown_states)}."
            )

    def escape(self, text: Column, *, is_role: bool = False) -> Column:
        """Escape control strings in the text. The separator only needs escaping in roles."""
        for control, code in self._codes(is_role):
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the control strings replaced by ``escape``."""
        for control, code in reversed(self._codes(is_role=True)):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    def next_state(self, state: Column, role: Column) -> Column:
        """Apply one transition to an integer-encoded state. The rejected state is absorbing."""
        case_expr = F.when(F.lit(False), _REJECTED)
        for source_state, role_transitions in self.transitions.items():
            for allowed_role, target_state in role_transitions.items():
                condition = (state == self._number(source_state)) & (
                    role == allowed_role
                )
                case_expr = case_expr.when(condition, self._number(target_state))
        return case_expr.otherwise(_REJECTED)

    def verdict(self, state: Column) -> Column:
        """Classify the last state as ``valid``, ``unfinished`` or ``out_of_order``."""
        is_final = state.isin([self._number(name) for name in self.final_states])
        case_expr = F.when(is_final, "valid").when(state == _REJECTED, "out_of_order")
        return case_expr.otherwise("unfinished")

    @property
    def _controls(self) -> list[str]:
        return [_ESCAPE, self.opening, self.closing, *self.reserved, self.separator]

    def _codes(self, is_role: bool) -> list[tuple[str, str]]:
        width = len(str(len(self._controls) - 1))
        codes = [
            (control, f"{_ESCAPE}{n:0{width}}")
            for n, control in enumerate(self._controls)
        ]
        return codes if is_role else codes[:-1]

    def _number(self, state: str) -> int:
        return _START + list(self.transitions).index(state)


def _has_affix_overlap(first: str, second: str) -> bool:
    """Check whether a proper suffix of either string is a proper prefix of the other."""
    sizes = range(1, min(len(first), len(second)))
    return any(first.endswith(second[:n]) or second.endswith(first[:n]) for n in sizes)


CHATML = ChatTemplate(
    opening="<|im_start|>",
    closing="<|im_end|>",
    reserved=["<|endoftext|>"],
    learn_closing=True,
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations, returning one row per ``conv_id`` and ``part``.

    Concatenating a conversation's ``n_parts`` parts in order gives its full text.

    - ``text``: the part's ``n_turns`` formatted turns.
    - ``segments``: the text split into three segments per turn, each with its ``start`` and
      ``length`` in code points and its ``loss`` mask flag.
    - ``verdict``: the template's validation result for the whole conversation.
    - ``first_fault``: the zero-based index, within this part, of the turn at which the state
      machine rejected the conversation.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn.")
    keyed_turns = turns.select(
        F.struct("conv_id").alias("chat"),
        F.expr(f"coalesce(turn DIV {turns_per_part}, {_LAST_PART}) AS stretch"),
        F.expr("0L AS piece"),
        F.struct(F.isnull("turn"), "turn").alias("place"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    entry_state = F.coalesce("entry_state", F.lit(_START))
    return (
        _parts(keyed_turns, template, turns_per_part)
        .withColumn("run", _run_state_machine(F.col("turns"), entry_state, template))
        .select(
            "chat.conv_id",
            F.zeroifnull("part").alias("part"),
            F.coalesce("n_parts", F.lit(1)).alias("n_parts"),
            F.size("turns").alias("n_turns"),
            F.array_join("run.segments.text", "").alias("text"),
            "run.segments",
            template.verdict(F.coalesce("last_state", "run.state")).alias("verdict"),
            "run.first_fault",
        )
    )


def parse_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the ``text`` of each part into unescaped ``turns`` and ``learnt`` columns.

    ``turns`` lists each ``role`` and ``text``, parsed using only the markers. ``learnt`` lists the
    text spans that ``segments`` includes in the loss.
    """

    def parse_turn(raw_turn: Column) -> Column:
        role_end = F.locate(template.separator, raw_turn, len(template.opening) + 1)
        role = F.substr(
            F.left(raw_turn, role_end - 1), F.lit(len(template.opening) + 1)
        )
        text = F.substr(raw_turn, role_end + len(template.separator))
        role = template.unescape(role)
        text = template.unescape(text)
        return F.struct(role.alias("role"), text.alias("text"))

    def extract_segment_text(segment: Column) -> Column:
        return template.unescape(
            F.substr("text", segment["start"] + 1, segment["length"])
        )

    turn_end_pattern = "".join(
        f"\\x{{{ord(char):x}}}" for char in template.closing + template.gap
    )
    raw_turns = F.filter(
        F.split("text", turn_end_pattern), lambda raw_turn: raw_turn != ""
    )
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    return formatted.withColumns(
        {
            "turns": F.transform(raw_turns, parse_turn),
            "learnt": F.transform(loss_segments, extract_segment_text),
        }
    )


def _parts(keyed_turns: DataFrame, template: ChatTemplate, max_turns: int) -> DataFrame:
    """Group ``turns`` into parts and add ``_CHAIN_COLUMNS``, which are null for single-part chats."""
    range_sizes = keyed_turns.groupBy(*_TURN_RANGE_KEYS).count()
    chat_stats = range_sizes.groupBy("chat").agg(
        F.count("*").alias("n"), F.max("count").alias("fullest")
    )
    metrics = ObservedMetrics(
        chat_stats.filter(f"n > 1 OR fullest > {max_turns}"), fullest="max(fullest)"
    )
    multipart_chats = broadcast_if_small(metrics.frame.select("chat"))
    max_range_size = metrics.totals()["fullest"]
    if max_range_size > max_turns:
        keyed_turns = _split_oversized_ranges(
            keyed_turns,
            broadcast_if_small(range_sizes.filter(f"count > {max_turns}")),
            max_turns,
        )
    parts = _collect_sorted_turns(keyed_turns, "role", "text")
    if not max_range_size:
        return parts.withColumns(dict.fromkeys(_CHAIN_COLUMNS, F.lit(None).cast("int")))
    part_roles = _collect_sorted_turns(
        keyed_turns.join(multipart_chats, "chat", "left_semi"), "role"
    )
    part_states = _chain_parts(part_roles, template, fan_in=max(max_turns, 2))
    return parts.join(broadcast_if_small(part_states), _PART_KEYS, "left")


def _collect_sorted_turns(keyed_turns: DataFrame, *columns: str) -> DataFrame:
    turns = F.sort_array(F.collect_list(F.struct("place", *columns)))
    return keyed_turns.groupBy(*_PART_KEYS).agg(turns.alias("turns"))


def _split_oversized_ranges(
    keyed_turns: DataFrame, oversized_ranges: DataFrame, max_turns: int
) -> DataFrame:
    """Split oversized turn ranges, assigning increasing ``piece`` numbers via a distributed sort.

    Duplicates of a turn are sorted in batches so that they can also be spread across tasks.
    """
    sort_keys = [*_TURN_RANGE_KEYS, "place", "role", "text"]
    split_turns = (
        keyed_turns.join(oversized_ranges, _TURN_RANGE_KEYS, "left_semi")
        .groupBy(*sort_keys)
        .agg(F.count("*").alias("copies"))
        .selectExpr("*", f"explode(sequence(1L, copies, {max_turns}L)) AS bundle")
        .orderBy(*sort_keys, "bundle")
        .selectExpr(
            *sort_keys,
            f"explode(sequence(bundle, least(copies, bundle + {max_turns - 1})))",
        )
        .selectExpr(
            *sort_keys, f"monotonically_increasing_id() DIV {max_turns} AS piece"
        )
    )
    return keyed_turns.join(
        oversized_ranges, _TURN_RANGE_KEYS, "left_anti"
    ).unionByName(materialize(split_turns))


def _chain_parts(parts: DataFrame, template: ChatTemplate, fan_in: int) -> DataFrame:
    """Number each conversation's parts and compute their entry states and the last state."""

    def compute_exit_state(entry_state: Column) -> Column:
        return F.aggregate(
            "turns.role",
            entry_state,
            lambda state, role: template.next_state(state, role),
        )

    transition_table = F.transform(
        F.lit(list(range(_START + len(template.transitions)))), compute_exit_state
    )
    part_transitions = materialize(
        parts.select(*_PART_KEYS, transition_table.alias("effect"))
    )
    metrics = ObservedMetrics(
        with_position(part_transitions, ["chat"], ["stretch", "piece"]),
        longest="max(pos) + 1",
    )
    numbered_parts = materialize(metrics.frame)
    states = _propagate_states(
        numbered_parts.withColumn("n_parts", F.lit(1)),
        metrics.totals()["longest"],
        fan_in,
    )
    part_states = numbered_parts.join(states, ["chat", "pos"]).withColumnRenamed(
        "pos", "part"
    )
    return part_states.select(
        *_PART_KEYS, *(F.col(name).cast("int") for name in _CHAIN_COLUMNS)
    )


def _propagate_states(nodes: DataFrame, max_nodes: int, fan_in: int) -> DataFrame:
    """Compute each node's ``entry_state`` and its chat's ``last_state`` and ``n_parts``.

    This is a tree-based prefix scan. A chat has up to ``max_nodes`` nodes, each with a ``pos``,
    ``effect`` and ``n_parts``. Each run of ``fan_in`` consecutive nodes becomes one node of the
    next level, so no collected list exceeds ``fan_in`` elements.
    """
    collect_transitions_sql = (
        "sort_array(collect_list(struct(pos, effect))).effect AS effects"
    )
    by_run = nodes.groupBy("chat", F.expr(f"pos DIV {fan_in} AS run"))
    runs = by_run.agg(
        F.expr(collect_transitions_sql), F.sum("n_parts").alias("n_parts")
    )
    exit_state_sql = "aggregate(effects, {}, (state, effect) -> effect[state])".format
    if max_nodes <= fan_in:
        runs = runs.selectExpr(
            "*", f"{_START} AS entry_state", f"{exit_state_sql(_START)} AS last_state"
        )
    else:
        compose_sql = (
            f"transform(effects[0], (_, start) -> {exit_state_sql('start')}) AS effect"
        )
        parent_nodes = runs.selectExpr("chat", "run AS pos", compose_sql, "n_parts")
        parent_states = _propagate_states(
            parent_nodes, -(-max_nodes // fan_in), fan_in
        ).withColumnRenamed("pos", "run")
        runs = runs.drop("n_parts").join(parent_states, ["chat", "run"])
    entry_states_sql = """aggregate(slice(effects, 1, size(effects) - 1),
        CAST(array(entry_state) AS array<int>),
        (states, effect) -> array_append(states, effect[element_at(states, -1)]))"""
    return runs.selectExpr(
        "*", f"posexplode({entry_states_sql}) AS (place, state)"
    ).selectExpr(
        "chat",
        f"run * {fan_in} + place AS pos",
        "state AS entry_state",
        "last_state",
        "n_parts",
    )


def _run_state_machine(
    turns: Column, entry_state: Column, template: ChatTemplate
) -> Column:
    """Fold the turns into a struct of the resulting ``state``, ``first_fault`` and ``segments``."""

    def render_turn(turn: Column) -> Column:
        role = template.escape(turn["role"], is_role=True)
        header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
        body = template.escape(turn["text"])
        return F.struct(
            turn["role"].alias("role"), header.alias("header"), body.alias("body")
        )

    def step(acc: Column, turn: Column) -> Column:
        is_trainable = turn["role"].isin(list(template.learnt_roles))
        segment_specs = [
            (turn["header"], F.lit(False)),
            (turn["body"], is_trainable),
            (
                F.lit(template.closing + template.gap),
                is_trainable & template.learn_closing,
            ),
        ]
        last_segment = F.try_element_at(acc["segments"], F.lit(-1))
        new_segments = []
        start = F.coalesce(last_segment["start"] + last_segment["length"], F.lit(0))
        for text, loss in segment_specs:
            new_segments.append(
                F.struct(text, start, F.length(text), loss).cast(_SEGMENT_TYPE)
            )
            start += F.length(text)
        state = template.next_state(acc["state"], turn["role"])
        is_first_rejection = (state == _REJECTED) & (acc["state"] != _REJECTED)
        turn_index = F.size(acc["segments"]) / len(segment_specs)
        first_fault = F.when(is_first_rejection, turn_index).otherwise(
            acc["first_fault"]
        )
        segments = F.concat(acc["segments"], F.array(*new_segments))
        return F.struct(state, first_fault, segments).cast(_ACCUMULATOR_TYPE)

    initial_acc = F.struct(entry_state, F.lit(None), F.array()).cast(_ACCUMULATOR_TYPE)
    return F.aggregate(F.transform(turns, render_turn), initial_acc, step)
