"""Repair chat conversations at the least cost, sharing the work between alike conversations.

A conversation becomes a string with one symbol for each row: its role and its first
fault. Re-Pair then replaces the most frequent pairs of neighbouring symbols, over
all conversations, by new symbols. Each symbol has one min-plus transfer matrix: the
cheapest edits that lead from one state of the wanted role order to another, with
their audit as a rope of the parts. The matrices are worked out bottom-up, once for
each rule, and every distinct string is then a short chain of them.

A sound conversation is empty or has an optional system turn and then pairs of a user
and an assistant turn. Edits: Keep a row; Rerole it to user or assistant; Delete it,
which blank and duplicate rows need; Insert an empty user or assistant turn. Of equally
cheap edits, those whose initials come first in ASCII order are taken.

Defined results: NULL roles and texts count as one space; rows are taken by turn, NULL
turns first, then by role and text; a NULL ``conv_id`` is a conversation of its own;
other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.ordering import with_position
from deskpulse.llm.tables import stored

BLANKS = " \t\n\v\f\r"
RULE_ROUNDS = 8
RULES_PER_ROUND = 32
FIRST_RULE = 0x4E00    # code point of the first rule; terminals are ASCII letters

ROLES = ("s", "u", "a", "x")  # system, user, assistant and any other
FAULTS = ("sound", "blank", "duplicate", "truncated")
TERMINALS = {chr(65 + 4 * f + r): (role, fault) for f, fault in enumerate(FAULTS) for r, role in enumerate(ROLES)}

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)   # what the repaired rows so far end with
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ENDS = (START, ASSISTANT)

Rope = str | tuple["Rope", "Rope"]
Edits = tuple[int, Rope]                      # cost and audit
Matrix = dict[tuple[int, int], Edits]


def letters(rope: Rope) -> Iterator[str]:
    """The characters of a rope from left to right."""
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += (part[1], part[0])


def better(new: Edits, old: Edits | None) -> bool:
    """Cheaper, or as cheap with the smaller audit.

    Equally cheap audits of the same rows never begin with one another, so the
    first difference also decides whatever follows.
    """
    if old is None or new[0] != old[0]:
        return old is None or new[0] < old[0]
    return next((a < b for a, b in zip(letters(new[1]), letters(old[1])) if a != b), False)


def product(first: Matrix, second: Matrix) -> Matrix:
    out: Matrix = {}
    for (a, b), (cost, audit) in first.items():
        for (c, d), (more, rest) in second.items():
            if b == c and better(edits := (cost + more, (audit, rest)), out.get((a, d))):
                out[a, d] = edits
    return out


def inserts() -> Matrix:
    """The fewest inserted turns that lead from each state to each other."""
    out: Matrix = {(state, state): (0, "") for state in NEXT}
    for start in NEXT:
        state, n = start, 0
        while (step := (start, NEXT[state][1])) not in out:
            n, state = n + 1, step[1]
            out[step] = (n * INSERT, "I" * n)
    return out


def terminal(role: str, fault: str) -> Matrix:
    """The edits of one row, with turns inserted before it."""
    row: Matrix = {(state, state): (DELETE, "D") for state in NEXT}
    if fault in ("sound", "truncated"):
        extra = TRUNCATED if fault == "truncated" else 0
        for state, (wanted, after) in NEXT.items():
            row[state, after] = (KEEP + extra, "K") if role == wanted else (REROLE + extra, "R")
        if role == "s":
            row[START, SYSTEM] = (KEEP + extra, "K")
    return product(inserts(), row)


def transfer_matrices(rules: dict[str, str]) -> dict[str, Matrix]:
    """One matrix for each symbol; a rule's is the product of the two symbols that it stands for."""
    matrices = {symbol: terminal(*meaning) for symbol, meaning in TERMINALS.items()}
    for symbol, (first, second) in rules.items():  # a rule's parts are always older than the rule
        matrices[symbol] = product(matrices[first], matrices[second])
    return matrices


def cheapest(packed: str, matrices: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and audit of the best repair of a packed string, found from its end to its start."""
    closing = inserts()
    ahead: dict[int, Edits] = {}
    for state in NEXT:
        for end in ENDS:
            if (edits := closing.get((state, end))) and better(edits, ahead.get(state)):
                ahead[state] = edits
    for symbol in reversed(packed):
        before: dict[int, Edits] = {}
        for (a, b), (cost, audit) in matrices[symbol].items():
            if b in ahead and better(edits := (cost + ahead[b][0], (audit, ahead[b][1])), before.get(a)):
                before[a] = edits
        ahead = before
    cost, audit = ahead[START]
    return cost, "".join(letters(audit))


def ordered_rows(conversations: DataFrame) -> DataFrame:
    """The rows with their ``position`` in the order of all conversations; a long one may span several tasks."""
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    return with_position(rows, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")])


def symbol_of(role: Column, fault: Column) -> Column:
    """The terminal of a row; ``fault`` is its place in FAULTS."""
    initial = F.substring(role, 1, 1)
    place = F.when(initial.isin(*ROLES[:3]), F.array_position(F.lit(list(ROLES)), initial) - 1).otherwise(3)
    return F.char(65 + 4 * fault + place)


def with_symbols(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``position`` and ``symbol`` of every row."""
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    # Equal rows of a conversation share this window, not the whole conversation.
    seen = F.min("position").over(Window.partitionBy("conv_id", "role", "text")) < F.col("position")
    fault = (F.when(last == "", 1).when(seen, 2).when(~last.isin(".", "!", "?"), 3).otherwise(0))
    return rows.select("conv_id", "turn", "position", symbol_of(F.col("role"), fault).alias("symbol"))


def symbol_strings(symbols: DataFrame) -> DataFrame:
    """One row for each conversation: ``first`` position, its ``symbols`` and its ``gaps`` in turn numbers."""
    by_place = F.sort_array(F.collect_list(F.struct("position", "symbol")))
    turns = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0))
    strings = symbols.groupBy("conv_id").agg(by_place.alias("rows"))
    gaps = symbols.groupBy("conv_id").agg(turns.alias("gaps"), F.min("position").alias("first"))
    return (strings.select(F.col("rows")[0]["position"].alias("first"), F.array_join("rows.symbol", "").alias("symbols"))
            .join(gaps, "first").select("conv_id", "first", "symbols", "gaps"))


def packed_by(symbols: Column, rules: dict[str, str]) -> Column:
    for symbol, pair in rules.items():
        symbols = F.replace(symbols, F.lit(pair), F.lit(symbol))
    return symbols


def frequent_pairs(strings: DataFrame, rounds: int = RULE_ROUNDS, at_once: int = RULES_PER_ROUND) -> dict[str, str]:
    """The rules of a Re-Pair grammar over the distinct strings ``symbols``, which occur ``times`` each.

    A round takes several frequent pairs that share no symbol. How many rules
    there are affects the time that repairs take, never their result.
    """
    rules: dict[str, str] = {}
    for _ in range(rounds):
        packed = strings.select(packed_by(F.col("symbols"), rules).alias("packed"), "times").where(F.length("packed") > 1)
        places = F.sequence(F.lit(1), F.length("packed") - 1)
        pairs = packed.select(F.explode(F.transform(places, lambda at: F.substring("packed", at, F.lit(2)))).alias("pair"), "times")
        top = (pairs.groupBy("pair").agg(F.sum("times").alias("times")).where(F.col("times") > 1)
               .orderBy(F.desc("times"), "pair").limit(at_once).collect())
        taken: set[str] = set()
        for row in top:
            if not taken & set(row.pair):
                taken |= set(row.pair)
                rules[chr(FIRST_RULE + len(rules))] = row.pair
        if not top:
            break
    return rules


def with_repairs(strings: DataFrame) -> DataFrame:
    """Add ``cost`` and ``audit``; each distinct string is worked out once."""
    distinct = stored(strings.groupBy("symbols").agg(F.count(F.lit(1)).alias("times")), "symbol-strings")
    rules = frequent_pairs(distinct)
    matrices = transfer_matrices(rules)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest(packed, matrices) for packed in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([cost for cost, _ in found], pa.int64()),
                 pa.array([audit for _, audit in found], pa.string())], ["symbols", "cost", "audit"])

    solved = distinct.select("symbols", packed_by(F.col("symbols"), rules)).mapInArrow(
        solve, "symbols string, cost long, audit string")
    return strings.join(solved, "symbols")


def repaired_rows(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after their edits: ``first``, ``place``, ``role`` and ``text``.

    ``rows`` have positions; each edit finds its row by that, whatever conversation it is in.
    """
    edits = F.split("audit", "")
    steps = repairs.select("first", F.posexplode(edits).alias("place", "edit")).where(F.col("edit") != "")
    before = Window.partitionBy("first").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    count = lambda condition: F.coalesce(F.count_if(condition).over(before), F.lit(0))
    steps = steps.select("first", "place", "edit", (F.col("first") + count(F.col("edit") != "I")).alias("position"),
                         count(F.col("edit") != "D").alias("kept_before"))
    joined = steps.where(F.col("edit") != "D").join(
        rows.select(F.col("position"), F.col("role").alias("old_role"), "text"), "position", "left")
    # Only a kept system turn can stand first and shift the others by one.
    system = joined.where((F.col("edit") == "K") & (F.col("kept_before") == 0) & F.startswith("old_role", F.lit("s")))
    shifted = joined.join(system.select("first", F.lit(1).alias("shift")), "first", "left")
    in_turn = F.when((F.col("kept_before") - F.coalesce("shift", F.lit(0))) % 2 == 0, "user").otherwise("assistant")
    return shifted.select("first", "place", F.when(F.col("edit") == "K", F.col("old_role")).otherwise(in_turn).alias("role"),
                          F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def conversation_repairs(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repair of every conversation, and the repaired rows.

    Repairs hold ``conv_id``, ``first``, ``symbols``, ``gaps``, ``cost`` and ``audit``; rows refer to them by ``first``.
    """
    rows = stored(ordered_rows(conversations), "ordered-rows")
    symbols = stored(with_symbols(rows), "row-symbols")
    repairs = stored(with_repairs(symbol_strings(symbols)), "repairs")
    return repairs, repaired_rows(rows, repairs)


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost, audit and a digest of the repaired rows for every id in ``conv_ids``.

    A conversation without rows has no faults and an empty repair.
    """
    repairs, rows = conversation_repairs(conversations)
    line = F.concat("role", F.lit(":"), "text")
    texts = (rows.groupBy("first").agg(F.sort_array(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
             .select("first", F.array_join("lines.line", "\n").alias("repaired")))
    count = lambda fault: F.length(F.regexp_replace("symbols", f"[^{''.join(s for s, m in TERMINALS.items() if m[1] == fault)}]", ""))
    roles = F.translate("symbols", "".join(TERMINALS), "".join(role for role, _ in TERMINALS.values()))
    sound = F.regexp_count(roles, F.lit("(?=su|ua|au)."))
    figures = {"gaps": F.col("gaps"), "blank": count("blank"), "duplicate": count("duplicate"), "truncated": count("truncated"),
               "illegal": F.length("symbols") - 1 - sound, "cost": F.col("cost")}
    found = repairs.join(texts, "first", "left").select(
        F.col("conv_id").alias("known_id"), *[value.cast("long").alias(name) for name, value in figures.items()],
        "audit", F.coalesce("repaired", F.lit("")).alias("repaired"))
    ids = conv_ids.select(F.col("conv_id").cast("long")).distinct()
    return ids.join(found, ids["conv_id"].eqNullSafe(found["known_id"]), "left").select(
        "conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in figures],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
