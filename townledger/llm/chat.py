"""Repair the role order of conversations at minimum cost, and render them with a chat template.

Valid role orders are defined by a finite-state machine whose state is the previous message's role. A turn can be
kept, relabelled, merged into the previous message, or preceded by empty filler messages. Each turn therefore maps to
a matrix of state transition costs, and the minimum-cost repair is a shortest path through those matrices.

The matrices compose, so a very long conversation is never collected into one task. It is split into runs of turns,
each run is reduced to one matrix, and those matrices determine the states at the run boundaries. Each boundary is then
advanced to the next message start, and the resulting parts are rendered independently. Concatenating the parts gives
exactly the same text as repairing the conversation without splitting it.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    inline,
    lit,
    lower,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    trim,
    udf,
    when,
)

from townledger.errors import ConfigurationError
from townledger.execution import materialize_lookup, materialize
from townledger.ordering import with_positions

START_STATE = ""

# Aliases that public chat datasets use for the user and assistant roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


class RoleGrammar(NamedTuple):
    """Allowed role transitions, the roles that may end a conversation, and the cost of each repair operation."""

    successors: Mapping[str, Sequence[str]] = {
        START_STATE: ("system", "user"),
        "user": ("assistant",),
        "assistant": ("user",),
        "system": ("user",),
    }
    final: Sequence[str] = ("assistant",)
    merge_cost: int = 3
    insert_cost: int = 4
    relabel_cost: int = 5


class ChatTemplate(NamedTuple):
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"


class RepairTransitions:
    """Minimum-cost transitions between every pair of grammar states, for each input role."""

    def __init__(self, grammar: RoleGrammar):
        self.states = [
            START_STATE,
            *(role for role in grammar.successors if role != START_STATE),
        ]
        state_paths = [self._routes_from(state, grammar) for state in self.states]
        if not any(role in state_paths[0] for role in grammar.final):
            raise ConfigurationError("the grammar accepts no conversation")

        # ``fillers`` lists the empty messages to insert before a new message. A transition without an entry is a merge.
        self.fillers: dict[tuple[int, int], list[str]] = {}
        costs = np.full((len(self.states), len(self.states)), np.inf)
        for src, reachable in enumerate(state_paths):
            for role, path in reachable.items():
                dst = self.states.index(role)
                self.fillers[src, dst] = path[:-1]
                costs[src, dst] = grammar.insert_cost * (len(path) - 1)
            if src and grammar.merge_cost <= costs[src, src]:
                self.fillers.pop((src, src), None)
                costs[src, src] = grammar.merge_cost

        self._unknown_role = costs + grammar.relabel_cost
        self._by_role = {
            role: costs + grammar.relabel_cost * (np.array(self.states) != role)
            for role in self.states[1:]
        }
        self.endings = [
            (
                []
                if state in grammar.final
                else next(
                    (path for role, path in paths.items() if role in grammar.final),
                    None,
                )
            )
            for state, paths in zip(self.states, state_paths)
        ]
        self.ending_costs = np.array(
            [
                np.inf if path is None else grammar.insert_cost * len(path)
                for path in self.endings
            ]
        )

    @staticmethod
    def _routes_from(state: str, grammar: RoleGrammar) -> dict[str, list[str]]:
        """Return the shortest valid role sequence from ``state`` to each reachable role, in breadth-first order."""
        paths: dict[str, list[str]] = {}
        queue = deque([(state, [])])
        while queue:
            current_state, path = queue.popleft()
            for role in grammar.successors[current_state]:
                if role not in paths:
                    paths[role] = [*path, role]
                    queue.append((role, paths[role]))
        return paths

    def matrices(self, roles: Sequence[str | None]) -> list[np.ndarray]:
        return [self._by_role.get(role, self._unknown_role) for role in roles]


def _costs_to_go(
    matrices: Sequence[np.ndarray], exit_costs: np.ndarray
) -> list[np.ndarray]:
    """Compute the minimum remaining cost from every state after each matrix."""
    remaining = [exit_costs]
    for matrix in reversed(matrices[1:]):
        remaining.append((matrix + remaining[-1]).min(axis=1))
    return remaining[::-1]


def _trace_path(
    matrices: Sequence[np.ndarray], entry_state: int, costs_to_go: Sequence[np.ndarray]
) -> list[int]:
    path = [entry_state]
    for matrix, remaining in zip(matrices, costs_to_go):
        path.append(int((matrix[path[-1]] + remaining).argmin()))
    return path


def find_min_cost_path(
    matrices: Sequence[np.ndarray], entry_state: int, exit_costs: np.ndarray
) -> list[int]:
    """Return the minimum-cost path as ``entry_state`` plus one state per matrix, breaking ties by lowest index."""
    return _trace_path(matrices, entry_state, _costs_to_go(matrices, exit_costs))


def _summarise_run(roles: list[str | None], transitions: RepairTransitions) -> tuple:
    """Compute a run's cost and number of leading merged turns for each (entry, exit) state pair, and its turn count.

    Repair costs are integers. The added fraction is a tie-breaker that orders paths from the same entry state
    consistently with ``find_min_cost_path``.
    """
    matrices = transitions.matrices(roles)
    states = np.arange(len(transitions.states))
    costs_by_exit = [
        _costs_to_go(matrices, np.where(states == exit_state, 0, np.inf))
        for exit_state in states
    ]
    costs, n_merged = [], []
    for entry_state in states.tolist():
        paths = [
            _trace_path(matrices, entry_state, remaining) for remaining in costs_by_exit
        ]
        for path, remaining in zip(paths, costs_by_exit):
            costs.append(
                float((matrices[0][entry_state] + remaining[0]).min())
                + sorted(paths).index(path) / len(paths)
            )
            n_merged.append(
                next(
                    (
                        i
                        for i, edge in enumerate(pairwise(path))
                        if edge in transitions.fillers
                    ),
                    len(roles),
                )
            )
    return costs, n_merged, len(roles)


def _plan_parts(runs: list, transitions: RepairTransitions) -> list[dict]:
    """Map each run to the parts it overlaps, with each part's position range and entry and exit states."""
    costs = np.reshape(
        [run["costs"] for run in runs], (len(runs), len(transitions.states), -1)
    )
    states = _trace_path(
        costs, 0, _costs_to_go(np.floor(costs), transitions.ending_costs)
    )
    parts, run_parts, position = [], [], 0
    for run_index, (run, (entry_state, exit_state)) in enumerate(
        zip(runs, pairwise(states))
    ):
        if n_merged := int(
            run["n_merged"][entry_state * len(transitions.states) + exit_state]
        ):
            parts[-1]["stop"] += n_merged
            run_parts.append((run_index, parts[-1]))
        start = position + n_merged
        position = position + run["n_turns"]
        if start < position:
            parts.append(
                dict(
                    part=len(parts),
                    start=start,
                    stop=position,
                    entry_state=entry_state,
                    exit_state=exit_state,
                )
            )
            run_parts.append((run_index, parts[-1]))
    return [
        {"run": run_index, "n_parts": len(parts), **part}
        for run_index, part in run_parts
    ]


def _render_part(
    roles: list[str | None],
    texts: list[str],
    path: list[int],
    is_last: bool,
    transitions: RepairTransitions,
    template: ChatTemplate,
) -> tuple:
    """Render one part, which contains only complete messages, returning its text, roles, edits and loss spans."""
    steps = []
    for position, (src, dst) in enumerate(pairwise(path)):
        role, fillers = transitions.states[dst], transitions.fillers.get((src, dst))
        steps.extend((position, filler, "", ["insert"]) for filler in fillers or [])
        actions = ["relabel"] * (role != roles[position]) + ["merge"] * (
            fillers is None
        )
        steps.append((position, role, texts[position], actions))
    if is_last:
        steps.extend(
            (len(roles), filler, "", ["insert"])
            for filler in transitions.endings[path[-1]]
        )

    fragments = []
    length = 0
    message_roles = []
    edits = []
    loss_spans = []
    for position, role, text, actions in steps:
        edits.extend(
            {"position": position, "action": action, "role": role} for action in actions
        )
        if "merge" in actions:
            prefix = template.joiner
        else:
            prefix = (
                template.closing if message_roles else ""
            ) + template.opening.format(role=role)
            message_roles.append(role)
        for marker in template.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        fragments += [prefix, text]
        length += len(prefix) + len(text)
        if text and role == template.trained_role:
            loss_spans.append({"start": length - len(text), "end": length})
    return "".join(fragments) + template.closing, message_roles, edits, loss_spans


def repair_and_render(
    conversations_df: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
) -> DataFrame:
    """Repair the role order in rows of ``conv_id, turn, role, text`` and render them as training text.

    Returns ``conv_id, part, n_parts, n_turns, text``, the ``roles`` of the repaired messages, the ``edits`` (indexed
    by turn position within the part), their counts and ``cost``, and ``loss_spans``: the code-point ranges of ``text``
    written by the trained role. A conversation of up to ``part_turns`` turns produces one row. Longer ones are split at
    the first message start at or after each multiple of ``part_turns``, so every part contains complete messages, and
    concatenating the parts in order gives the unsplit text. Results are independent of input partitioning.

    Turns are ordered by number (nulls first), then role and text. Rows with a turn number are deduplicated; rows
    without one are all kept. Null text is treated as empty, null or unknown roles are relabelled, and rows with a null
    ``conv_id`` form one conversation. Template markers inside a text are escaped by inserting a space, so that a turn
    cannot inject another message. Other columns are ignored, and empty input gives empty output.
    """
    transitions = RepairTransitions(grammar)
    n_states = len(transitions.states)

    @udf("costs array<double>, n_merged array<int>, n_turns int", useArrow=True)
    def summarise(roles):
        return _summarise_run(roles, transitions)

    @udf(
        "array<struct<run: bigint, n_parts: int, part: int, start: bigint, stop: bigint, entry_state: int,"
        " exit_state: int>>",
        useArrow=True,
    )
    def plan_parts(runs):
        return _plan_parts(runs, transitions)

    @udf(
        "text string, roles array<string>, edits array<struct<position: int, action: string, role: string>>,"
        " loss_spans array<struct<start: bigint, end: bigint>>",
        useArrow=True,
    )
    def render(roles, texts, entry_state, exit_state, is_last):
        exit_costs = (
            transitions.ending_costs
            if is_last
            else np.where(np.arange(n_states) == exit_state, 0, np.inf)
        )
        path = find_min_cost_path(transitions.matrices(roles), entry_state, exit_costs)
        return _render_part(roles, texts, path, is_last, transitions, template)

    aliases = {
        alias: role
        for alias, role in ROLE_ALIASES.items()
        if alias not in transitions.states
    }
    turns_df = conversations_df.select(
        # Wrap the join key in a struct to make joins null-safe.
        struct("conv_id").alias("conversation"),
        "turn",
        lower(trim("role")).alias("role"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    ).replace(aliases, subset="role")

    long_keys_df = (
        turns_df.groupBy("conversation").count().filter(col("count") > part_turns)
    )
    long_keys_df = materialize_lookup(long_keys_df.select("conversation"))
    turn = struct("turn", "role", "text")
    is_numbered = col("turn").isNotNull()
    distinct_turns = concat(
        collect_set(when(is_numbered, turn)), collect_list(when(~is_numbered, turn))
    )
    unsplit_df = (
        turns_df.join(long_keys_df, "conversation", "left_anti")
        .groupBy("conversation")
        .agg(sort_array(distinct_turns).alias("turns"))
        .withColumns(
            {
                "part": lit(0),
                "n_parts": lit(1),
                "entry_state": lit(0),
                "exit_state": lit(0),
            }
        )
    )

    # Sort long conversations across tasks and split them into runs. The boundary states depend only on the roles.
    long_turns_df = turns_df.join(long_keys_df, "conversation", "left_semi")
    long_turns_df = (
        long_turns_df.filter(is_numbered)
        .distinct()
        .union(long_turns_df.filter(~is_numbered))
    )
    position = col("position")
    runs_df = materialize(
        with_positions(long_turns_df, ["conversation"], ["turn", "role", "text"])
    ).withColumn("run", floor(position / part_turns))
    run_parts_df = (
        runs_df.groupBy("conversation", "run")
        .agg(sort_array(collect_list(struct(position, "role"))).alias("turns"))
        .withColumn("summary", summarise("turns.role"))
        .groupBy("conversation")
        .agg(sort_array(collect_list(struct("run", "summary"))).alias("runs"))
        .select("conversation", inline(plan_parts("runs.summary")))
    )
    parts_df = (
        runs_df.join(run_parts_df, ["conversation", "run"])
        .filter((col("start") <= position) & (position < col("stop")))
        .groupBy("conversation", "part", "n_parts", "entry_state", "exit_state")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )

    is_last = col("part") == col("n_parts") - 1
    rendered_df = (
        unsplit_df.unionByName(parts_df)
        .withColumn(
            "rendered",
            render("turns.role", "turns.text", "entry_state", "exit_state", is_last),
        )
        .select(
            "conversation.conv_id",
            "part",
            "n_parts",
            size("turns").alias("n_turns"),
            "rendered.*",
        )
    )
    return rendered_df.withColumns(
        {
            "n_merged": size(F.filter("edits", lambda edit: edit.action == "merge")),
            "n_relabelled": size(
                F.filter("edits", lambda edit: edit.action == "relabel")
            ),
            "n_inserted": size(F.filter("edits", lambda edit: edit.action == "insert")),
        }
    ).withColumn(
        "cost",
        col("n_merged") * grammar.merge_cost
        + col("n_relabelled") * grammar.relabel_cost
        + col("n_inserted") * grammar.insert_cost,
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as ChatML, repairing its role order at minimum cost."""
    return repair_and_render(spark.read.parquet(f"{data_dir}/conversations.parquet"))
