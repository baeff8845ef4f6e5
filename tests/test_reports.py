"""Periodic reports, boards and profiles against direct computations over the typed rows."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from quarry.operators import core, estimate
from quarry.plans import forum, inputs, logs, music, rates, receipts, stats
from tests.oracle import assert_same


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("module,name", [(rates, "exchange_rate_range"), (music, "play_entity_profile")])
def test_same_rows_as_sql(spark, base, module, name):
    assert_same(getattr(module, name)(spark, base), base, name)


def test_shift_gaps(spark, base):
    shifts = defaultdict(list)
    for d in inputs.receipt_documents(spark, base).collect():
        if d.kkt_reg_id is not None and d.shift_number is not None:
            shifts[d.kkt_reg_id, d.shift_number].append(d.subtype)
    want = [(*k, "openShift" in s, "closeShift" in s, len(s)) for k, s in shifts.items() if not {"openShift", "closeShift"} <= set(s)]
    assert _rows(receipts.register_shift_gaps(spark, base)) == sorted(want, key=repr)


def test_weekly_statement(spark, base):
    weeks = defaultdict(list)
    for d in inputs.receipt_documents(spark, base).collect():
        if d.subtype == "receipt" and d.user_inn is not None and d.doc_time is not None:
            day = d.doc_time.date()
            weeks[d.user_inn, day - timedelta(day.weekday())].append(d)
    total = {k: sum(d.total_sum or 0 for d in ds) for k, ds in weeks.items()}
    want = [(inn, week, len(ds), total[inn, week], max((d.total_sum for d in ds if d.total_sum is not None), default=None),
             len({d.kkt_reg_id for d in ds} - {None}), total[inn, week] - total.get((inn, week - timedelta(7)), 0))
            for (inn, week), ds in weeks.items()]
    assert _rows(receipts.taxpayer_weekly_statement(spark, base)) == sorted(want, key=repr)


def test_daily_traffic(spark, base):
    days = defaultdict(list)
    for r in inputs.requests(spark, base).collect():
        days[r.ts.date()].append(r)
    top = lambda values: min(Counter(values).items(), key=lambda x: (-x[1], x[0]))[0]
    want = [(day, len(rs), len({(r.ip, r.agent) for r in rs}), sum(r.status >= 400 for r in rs), sum(r.bytes or 0 for r in rs),
             top([r.ts.hour for r in rs]), top([r.url for r in rs])) for day, rs in days.items()]
    assert _rows(logs.daily_traffic_report(spark, base)) == sorted(want, key=repr)


def test_problem_digest_counts_every_problem(spark, base):
    digest = logs.server_problem_digest(spark, base).collect()
    assert sum(r["count"] for r in digest) == inputs.server_log(spark, base).where("level in ('WARN', 'ERROR')").count()
    assert len({(r.level, r.problem) for r in digest}) == len(digest)
    assert not any(c.isdecimal() and c.isascii() for r in digest for c in r.problem)


def test_tag_boards_and_response_times(spark, base):
    posts = inputs.posts(spark, base).collect()
    answers, tags = defaultdict(list), defaultdict(set)
    for p in posts:
        if p.post_type_id == 2:
            answers[p.parent_id].append(p)
        elif p.post_type_id == 1:
            tags[p.id] |= set(p.tags or [])
    waits = defaultdict(list)
    for q in posts:
        if q.post_type_id == 1 and q.creation_time is not None:
            later = [a.creation_time - q.creation_time for a in (answers[q.id] if q.id is not None else []) if a.creation_time and a.creation_time >= q.creation_time]
            for tag in set(q.tags or []):
                waits[tag].append(min(later) / timedelta(hours=1) if later else None)
    got = {r.tag: r for r in forum.tag_response_times(spark, base).collect()}
    assert set(got) == set(waits)
    for tag, found in waits.items():
        known = [w for w in found if w is not None]
        assert (got[tag].questions, got[tag].answered) == (len(found), len(known))
        assert got[tag].median_hours == (pytest.approx(median(known)) if known else None)

    scores = defaultdict(list)
    for parent, found in answers.items():
        for a in found:
            if a.owner_user_id is not None and a.score is not None and parent is not None:
                for tag in tags[parent]:
                    scores[tag, a.owner_user_id].append(a.score)
    boards = defaultdict(list)
    for (tag, user), s in scores.items():
        boards[tag].append((-sum(s), user, len(s)))
    want = [(tag, user, -s, n, i) for tag, members in boards.items() for i, (s, user, n) in enumerate(sorted(members))]
    assert _rows(forum.tag_expert_leaderboard(spark, base)) == sorted(want, key=repr)


def test_attribute_profile(spark):
    # Made-up dump rows: attributes in any order, one repeated, one value that looks like an attribute.
    lines = [("posts-1.xml", '  <row Id="1" Score="-3" />'), ("posts-1.xml", '<row Score="x" Id="2" Id="9" Title="a Id= b" />'),
             ("posts-1.xml", "<posts>"), ("users-1.xml", '<row Id="1" />'), ("other.xml", '<row Id="1" />')]
    got = _rows(forum.ops.attribute_profile(spark.createDataFrame(lines, "file string, line string")))
    assert got == [("posts", "Id", 2, 0, 2, 2), ("posts", "Score", 2, 0, 1, 2), ("posts", "Title", 1, 1, 0, 1), ("users", "Id", 1, 0, 1, 1)]


def test_medians_of_groups_with_many_equal_values(spark):
    rows = [("a", float(i % 7)) for i in range(30_000)] + [("b", float(i)) for i in range(40_001)] + [("c", 1.0), ("c", 4.0), ("d", None)]
    got = dict(map(tuple, estimate.medians_by(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()))
    assert got == {k: median(v for x, v in rows if x == k) for k in "abc"}


def test_trip_estimates(spark, base):
    got = stats.trip_estimates_by_hour(spark, base).collect()
    trips = spark.read.parquet(f"{base}/trips.parquet")
    assert sum(r.trips for r in got) == trips.count()
    for r in got:
        hour = trips.where(F.hour("pickup_time") == r.hour)
        paid = [x.payment_type == 1 for x in hour.where("payment_type is not null").collect()]
        minutes = [(x.dropoff_time - x.pickup_time) / timedelta(minutes=1) for x in hour.where("dropoff_time is not null").collect()]
        if paid:
            assert r.card_share == pytest.approx(sum(paid) / len(paid)) and r.card_lo <= r.card_share <= r.card_hi
        if minutes:
            assert (r.mean_minutes, r.median_minutes) == (pytest.approx(sum(minutes) / len(minutes)), pytest.approx(median(minutes)))


def test_board_ranks_have_no_gaps(spark):
    rows = [("x", i, i % 3) for i in range(20)]
    got = core.board_ranks(spark.createDataFrame(rows, "board string, member bigint, score bigint"), "board", "member", "score")
    assert [r.member for r in got.orderBy("rank").collect()] == [m for _, m, _ in sorted(rows, key=lambda r: (-r[2], r[1]))]
