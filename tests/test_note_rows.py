"""Note validation, lifecycle, keyword tagging and the upsert on rows built
here, with odd cases: bad ids and coordinates, date forms, empty texts,
closing comments out of order, repeats and late copies."""

import datetime as dt

from pyspark.sql import functions as F

from gridscout.functions.text import keyword_hits, note_text
from gridscout.functions.timeparse import parse_note_time
from gridscout.operators import notes as N
from gridscout.operators.countries import country_boxes
from gridscout.schemas import GAZETTEER, NOTE_FEED, NOTE_USERS

UTC = dt.timezone.utc


def _c(date, uid="1", user="ann", action="commented", text="hello"):
    return (date, uid, user, action, text)


def _row(run, note_id, comments, lat="10.0", lon="20.0", created="2024-01-01 10:00:00 UTC", status="open"):
    return (run, dt.datetime(2024, 6, run, tzinfo=UTC), lat, lon, note_id, created, status,
            None if comments is None else (comments,))


def feed(spark, rows):
    return spark.createDataFrame(rows, NOTE_FEED)


def test_date_forms(spark):
    texts = ["2024-01-02T03:04:05Z", "2024-01-02T03:04:05+02:00", "2024-01-02 03:04:05 UTC",
             "2024-01-02 03:04:05", "2024-01-02 03:04", "2024-01-02T03:04Z", "2024-01-02T03:04+01:00",
             "2024-01-02", "junk", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_note_time(F.col("t"))).collect()]
    want = [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 1, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5),
            dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4), dt.datetime(2024, 1, 2, 3, 4),
            dt.datetime(2024, 1, 2, 2, 4), None, None, None, None]
    assert got == want


def test_quarantine_reasons_in_order(spark):
    rows = [
        _row(1, None, []), _row(1, " ", []), _row(1, "12x", []), _row(1, "99999999999999999999", []),
        _row(1, "5", [], lat=""), _row(1, "5", [], lon=None), _row(1, "5", [], lat="abc"),
        _row(1, "5", [], created=None), _row(1, "5", [], created="2024-13-45 10:00"),
        _row(1, " 7 ", [], lat=" 1.5 "),
    ]
    got = [r.reason for r in N.quarantine(feed(spark, rows)).orderBy(F.monotonically_increasing_id()).collect()]
    assert got == ["missing_id", "missing_id", "bad_id", "bad_id", "missing_coordinate", "missing_coordinate",
                   "bad_coordinate", "missing_date", "bad_date"]
    assert [r.note_id for r in N.valid_rows(feed(spark, rows)).collect()] == [7]


def test_keywords_substrings_repeats_and_spans(spark):
    # made-up comment texts for the test
    comments = [_c("2024-01-01 10:00:00", text="The POWER LINE is down"), _c("2024-01-01 11:00:00", text=""),
                _c("2024-01-01 12:00:00", text=None), _c("2024-01-01 13:00:00", text="near the sub"),
                _c("2024-01-01 14:00:00", text="station; place")]
    df = feed(spark, [_row(1, "1", comments)]).select(note_text(F.col("comments.comment")).alias("t"))
    assert df.first().t == "the power line is down near the sub station; place"
    words = ["power", "ac", "Power", "sub station", "missing", "power"]
    got = df.select(keyword_hits(F.col("t"), words).alias("k")).first().k
    assert got == ["power", "ac", "Power", "sub station", "power"]


def test_lifecycle_uses_last_closing_comment_in_list_order(spark):
    comments = [_c("2024-01-05 10:00:00", action="closed"), _c("2024-01-03 10:00:00", action="reopened"),
                _c("2024-01-02 10:00:00", action="closed"), _c("bad", action="commented")]
    rows = [_row(1, "1", comments, status="closed"), _row(1, "2", comments, status=""),
            _row(1, "3", [_c("2024-01-02 10:00:00", action="opened")], status="closed"), _row(1, "4", None)]
    got = {r.note_id: r for r in N.with_lifecycle(N.valid_rows(feed(spark, rows))).collect()}
    assert got[1].closed_at == dt.datetime(2024, 1, 2, 10) and got[1].updated_at == dt.datetime(2024, 1, 5, 10)
    assert got[2].status_n == "open" and got[2].closed_at is None
    assert got[3].closed_at is None
    assert got[4].n_comments == 0 and got[4].updated_at == dt.datetime(2024, 1, 1, 10)


def _boxes(spark):
    gaz = spark.createDataFrame([("A", "A", 1, ["0", "30", "0", "30"]), ("B", "B", 1, ["5", "15", "5", "15"])],
                                GAZETTEER)
    return country_boxes(gaz)


def _users(spark):
    return spark.createDataFrame([(10, "ann", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1))], NOTE_USERS)


def test_upsert_is_idempotent_and_ignores_late_rows(spark):
    kw = ["power"]
    boxes = _boxes(spark)
    first = [_row(1, "1", [_c("2024-01-01 10:00:00", text="power")]),
             _row(1, "2", [_c("2024-01-01 10:00:00", user="bob", text="x")], lat="40.0")]
    later = [_row(3, "1", [_c("2024-01-01 10:00:00", text="power"), _c("2024-01-02 10:00:00", user="cy",
                                                                       action="closed", text="done")],
                  status="closed", created="2024-01-01 10:00")]
    late = [_row(2, "1", [_c("2024-01-01 10:00:00", text="old")])]
    s1 = N.import_notes(feed(spark, first), _users(spark), kw, boxes)
    s2 = N.upsert(s1, feed(spark, later), kw, boxes)
    s3 = N.upsert(s2, feed(spark, late), kw, boxes)
    s4 = N.upsert(s3, feed(spark, later), kw, boxes)
    for s in (s3, s4):
        notes = {r.id: r for r in s.public_notes().collect()}
        assert notes[1].status == "closed" and notes[1].is_power_related
        assert notes[1].country == "A" and notes[2].country is None
        comments = sorted((r.note_id, r.comment_idx, r.body) for r in s.comments.collect())
        assert comments == [(1, 0, "power"), (1, 1, "done"), (2, 0, "x")]
        users = sorted((r.display_name, r.id) for r in s.users.collect())
        assert users == [("ann", 10), ("bob", 11), ("cy", 12)]


def test_comment_rows_body_event_and_authors(spark):
    comments = [_c("2024-01-01 10:00:00", text=None, action=None), _c("2024-01-01 11:00:00", text=""),
                _c("", text="no date"), _c("2024-01-01 12:00:00", uid="", user="ghost", text="anon"),
                _c("2024-01-01 13:00:00", user="Ann ", text="spaces count")]
    st = N.import_notes(feed(spark, [_row(1, "1", comments)]), _users(spark), ["x"], _boxes(spark))
    got = sorted((r.comment_idx, r.body, r.event, r.author_id) for r in st.comments.collect())
    names = {r.id: r.display_name for r in st.users.collect()}
    assert [(g[0], g[1], g[2]) for g in got] == [(0, "", "commented"), (1, None, "commented"),
                                                 (3, "anon", "commented"), (4, "spaces count", "commented")]
    assert names[got[0][3]] == "ann" and got[2][3] is None and names[got[3][3]] == "Ann "


def test_notes_table_shuffles_only_what_is_read(spark):
    rows = [_row(1, "1", [_c("2024-01-01 10:00:00", text="power")]),
            _row(1, "2", None), _row(1, "2", None), _row(2, None, [_c("2024-01-01 10:00:00", text="power")]),
            _row(2, "1", [_c("2024-01-01 10:00:00", text=None), _c(None, text="a POWER line"), _c("2024-01-02 10:00:00", action="closed", text="")],
                 status="closed")]
    notes = N.import_notes_table(feed(spark, rows), ["power"], _boxes(spark))
    got = {r.id: (r.status, r.closed_at and r.closed_at.day, r.power_keywords) for r in notes.collect()}
    assert got == {1: ("closed", 2, ["power"]), 2: ("open", None, [])}
    plan = notes.select("id", "is_power_related")._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" in plan and "events" not in plan and "action" not in plan.partition("Aggregate")[2].partition("Project")[0]
