"""Comparable patients without the diagnosis, and what sets cohort members apart from them."""

from __future__ import annotations

import datetime as dt
import heapq
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import age_at_least, birth_date
from cohortlens.operators.analysis import dated_events
from cohortlens.operators.cohort import cohort_persons, first_index_dates
from cohortlens.operators.relational import key_side
from cohortlens.session import shared_work_dir

BLOCK_PERSONS = 100_000     # persons of neighbouring birth dates paired in one task, doubled in each round
ID_RANGES = 64              # tasks that number the persons of one birth date
PAIRED_ARROW = pa.schema([
    ("person_id", pa.int64()), ("control_person_id", pa.int64()), ("gap_days", pa.int32()), ("gender", pa.int64()),
    ("day", pa.int32()), ("member", pa.bool_()), ("place", pa.int64())])
PAIRED = "person_id bigint, control_person_id bigint, gap_days int, gender bigint, day int, member boolean, place bigint"


def matched_controls(person: DataFrame, cohort: DataFrame, as_of: dt.date, min_age: Decimal | int | float = 18,
                     block_persons: int = BLOCK_PERSONS) -> DataFrame:
    """(person_id, control_person_id, gap_days): a control of the same sex and nearest in age for each member.

    Controls are adults outside the cohort. All possible pairs, ranked by the days between both
    birth dates, then by the member's and the control's id, are kept in this order unless one of
    the two is taken. A member has no row only if the controls of their sex run out.

    Persons born on one day are paired first, by their places in the order of ids. Those left over
    lie on a line of birth dates, which is cut into blocks. A block settles the pairs that nobody
    outside it can disturb; the next round cuts elsewhere, into larger blocks, until all are settled.
    The result doesn't depend on the size of blocks.
    """
    shared_work_dir(person.sparkSession)
    left = _born_together(_people(person, cohort, as_of, min_age)).checkpoint()
    pairs = []
    while True:
        pairs.append(left.where("control_person_id is not null").select(
            "person_id", "control_person_id", "gap_days"))
        left = left.where("control_person_id is null")
        if left.isEmpty():
            break
        left = _blocks(left, block_persons).groupBy("gender", "block").applyInArrow(_settle, PAIRED).checkpoint()
        block_persons *= 2
    result = pairs[0]
    for more in pairs[1:]:
        result = result.unionByName(more)
    return result


def _people(person: DataFrame, cohort: DataFrame, as_of: dt.date, min_age: Decimal | int | float) -> DataFrame:
    """(person_id, gender, day, member) of all adults; ``day`` counts birth dates from 1970."""
    born = birth_date(F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth"))
    adults = person.where(age_at_least(born, as_of, min_age)).select(
        "person_id", F.struct(F.col("gender_concept_id").alias("gender"), F.unix_date(born).alias("day")).alias("who"),
        F.lit(False).alias("member"))
    members = cohort_persons(cohort).select("person_id", F.lit(True).alias("member"))
    return (adults.unionByName(members, allowMissingColumns=True).groupBy("person_id")
            .agg(F.min("who").alias("who"), F.bool_or("member").alias("member"))
            .select("person_id", "who.*", "member").where("gender is not null and day is not null"))


def _born_together(people: DataFrame) -> DataFrame:
    """Pairs of persons born on one day, and the persons left over, in the columns of :data:`PAIRED`.

    Each birth date's ids are numbered in ranges, so that a date that very many persons share
    (a placeholder, say) is spread over tasks.
    """
    cuts = people.agg(F.percentile_approx("person_id", [i / ID_RANGES for i in range(1, ID_RANGES)])).first()[0]
    bounds = F.array(*[F.lit(cut).cast("bigint") for cut in sorted(set(cuts or []))])
    group = ["gender", "day", "member"]
    ranged = people.withColumn("range", F.size(F.filter(bounds, lambda cut: cut < F.col("person_id"))))
    before = ranged.groupBy(*group, "range").agg(F.count("*").alias("persons")).select(
        *group, "range", (F.sum("persons").over(Window.partitionBy(group).orderBy("range")) - F.col("persons"))
        .alias("before"))
    numbered = ranged.withColumn("place", F.row_number().over(
        Window.partitionBy(*group, "range").orderBy("person_id"))).join(before, [*group, "range"])
    of_member = F.max(F.when(F.col("member"), F.col("person_id")))
    other = F.max(F.when(~F.col("member"), F.col("person_id")))
    met = numbered.groupBy("gender", "day", (F.col("place") + F.col("before")).alias("place")).agg(
        of_member.alias("one"), other.alias("other"))
    both = F.col("one").isNotNull() & F.col("other").isNotNull()
    return met.select(F.coalesce("one", "other").alias("person_id"), F.when(both, F.col("other")).alias("control_person_id"),
                      F.when(both, F.lit(0)).alias("gap_days"), "gender", "day", F.col("one").isNotNull().alias("member"), "place")


def _blocks(left: DataFrame, size: int) -> DataFrame:
    """Adds each person's block of neighbouring birth dates, and the nearest dates outside it.

    Sexes with only members or only controls left are done and leave. So do persons who have more
    of their own kind before them on their birth date than there are of the other kind in all. The
    windows see one row for each birth date, not persons.
    """
    line = Window.partitionBy("gender").orderBy("day")
    sex = Window.partitionBy("gender")
    others = F.sum(F.when(F.col("member"), 0).otherwise(F.col("persons"))).over(sex)
    days = (left.groupBy("gender", "day", "member").agg(F.count("*").alias("persons"), F.min("place").alias("first"))
            .withColumn("partners", F.when(F.col("member"), others).otherwise(
                F.sum("persons").over(sex) - others))
            .where("partners > 0").withColumn("persons", F.least("persons", "partners"))
            .select("gender", "day", (F.col("first") + F.col("partners")).alias("end"),
                    F.lag("day").over(line).alias("earlier"), F.lead("day").over(line).alias("later"),
                    F.floor((F.sum("persons").over(line) - F.col("persons") + size // 2) / size).alias("block")))
    block = Window.partitionBy("gender", "block")
    placed = days.select("gender", "day", "end", "block", F.min_by("earlier", "day").over(block).alias("earlier"),
                         F.max_by("later", "day").over(block).alias("later"))
    return left.join(placed, ["gender", "day"]).where("place < end").drop("end")


def _settle(rows: pa.Table) -> pa.Table:
    """The pairs of a block that hold whatever lies outside, and the persons still open.

    Every birth date has only members or only controls left. The best pair is always one of two
    neighbouring dates, each giving its smallest id. A date within reach of someone outside, or of
    a date already open, is open from then on. A block that is the whole line leaves nobody open.
    """
    rows = rows.sort_by([("day", "ascending"), ("person_id", "ascending")])
    ids_by_day = zip(*[rows[name].to_pylist() for name in ("day", "member", "person_id", "place")])
    dates = []
    for (day, member), people in groupby(ids_by_day, key=lambda row: row[:2]):
        people = list(people)
        dates.append((day, member, [row[2] for row in people], people[0][3]))
    taken = [0] * len(dates)
    # For each side (earlier, later) and kind of person, the nearest date that isn't settled here.
    threats = [dict.fromkeys((False, True), rows[name][0].as_py()) for name in ("earlier", "later")]
    beside = [[i - 1 for i in range(len(dates))], [i + 1 for i in range(len(dates))]]
    ends = [0, len(dates) - 1]
    queue: list[tuple[int, int, int, int, int, int]] = []
    pairs, still_open = [], []

    def offer(i: int, j: int) -> None:
        if (0 <= i and j < len(dates) and dates[i][1] != dates[j][1]
                and all(taken[k] < len(dates[k][2]) for k in (i, j))):
            member, control = (i, j) if dates[i][1] else (j, i)
            heapq.heappush(queue, (dates[j][0] - dates[i][0], 1, dates[member][2][taken[member]],
                                   dates[control][2][taken[control]], member, control))

    def watch(side: int) -> None:
        i = ends[side]
        if 0 <= i < len(dates):
            threat = threats[side][not dates[i][1]]
            if threat is not None:
                heapq.heappush(queue, (abs(dates[i][0] - threat), 0, side, 0, i, i))

    def leave(i: int) -> None:
        earlier, later = beside[0][i], beside[1][i]
        taken[i] = len(dates[i][2])
        if earlier >= 0:
            beside[1][earlier] = later
        if later < len(dates):
            beside[0][later] = earlier
        for side, next_one in enumerate((later, earlier)):
            if ends[side] == i:
                ends[side] = next_one
                watch(side)
        offer(earlier, later)

    for i in range(len(dates) - 1):
        offer(i, i + 1)
    watch(0)
    watch(1)
    while queue:
        gap, is_pair, one, other, i, j = heapq.heappop(queue)
        if not is_pair:
            day, member, ids, place = dates[i]
            if taken[i] < len(ids) and ends[one] == i:
                still_open += [(ids[k], None, None, day, member, place + k) for k in range(taken[i], len(ids))]
                threats[one][member] = day
                leave(i)
            continue
        if any(taken[k] == len(dates[k][2]) or dates[k][2][taken[k]] != head for k, head in ((i, one), (j, other))):
            continue
        pairs.append((one, other, gap, dates[i][0], True, None))
        taken[i] += 1
        taken[j] += 1
        used_up = [k for k in (i, j) if taken[k] == len(dates[k][2])]
        for k in used_up:
            leave(k)
        for k in {i, j} - set(used_up):
            offer(beside[0][k], k)
            offer(k, beside[1][k])
    gender = rows["gender"][0].as_py()
    columns = list(zip(*[(*row[:3], gender, *row[3:]) for row in pairs + still_open])) or [[]] * len(PAIRED_ARROW)
    return pa.table([pa.array(values, field.type) for values, field in zip(columns, PAIRED_ARROW)], PAIRED_ARROW)


def compare_before_diagnosis(pairs: DataFrame, cohort: DataFrame, tables: dict[str, DataFrame],
                             small_cohort: bool = False) -> DataFrame:
    """How many members and how many controls had each concept recorded before the diagnosis.

    ``pairs`` are those of :func:`matched_controls`; both persons of a pair are looked at before the
    member's first index date, and pairs without one are left out. ``difference`` is the standardised
    difference of both shares, null where neither share varies. Concepts that are null or 0 don't count.
    """
    shared_work_dir(pairs.sparkSession)
    dated = pairs.join(key_side(first_index_dates(cohort).where("first_date is not null"), "person_id", small_cohort),
                       "person_id").select("person_id", "control_person_id", "first_date").checkpoint()
    sides = dated.select("person_id", "first_date", F.lit(True).alias("member")).unionByName(
        dated.select(F.col("control_person_id").alias("person_id"), "first_date", F.lit(False).alias("member")))
    sides = key_side(sides, "person_id", small_cohort)
    found = None
    for name, table in tables.items():     # each table meets the persons before they are stacked
        events = (dated_events({name: table}).where("concept_id <> 0").join(sides, "person_id")
                  .where("date < first_date").select("event", "concept_id", "person_id", "member"))
        found = events if found is None else found.unionByName(events)
    counted = found.distinct().groupBy("event", "concept_id").agg(
        F.count_if("member").alias("members"), F.count_if(~F.col("member")).alias("controls"))
    total = F.lit(dated.count()).cast("bigint")
    p, q = F.col("members") / total, F.col("controls") / total
    return counted.select("event", "concept_id", total.alias("pairs"), "members", "controls", F.try_divide(
        p - q, F.sqrt((p * (1 - p) + q * (1 - q)) / 2)).alias("difference"))
