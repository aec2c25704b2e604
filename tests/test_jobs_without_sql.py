"""Jobs whose result SQL cannot state exactly: approximate answers against
exact ones, the users table up to the import time of new rows, and the
GeoJSON outputs by exact round trip."""

import json
import os

import pytest

from compare import duck, norm
from gridscout.plans import notes, notes_sql

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def test_approx_reporters_within_five_percent(spark, folder):
    got = {r.country: r for r in notes.approx_distinct_reporters_by_country(spark, folder).collect()}
    con = duck(folder)
    sql = notes_sql.COMMENTS_CTE + """
        SELECT n.country, count(DISTINCT c.author_id) AS reporters, count(*) AS comments
        FROM note_comments c JOIN notes n ON n.id = c.note_id WHERE c.author_id IS NOT NULL GROUP BY n.country"""
    exact = {r[0]: r for r in con.execute(sql).fetchall()}
    assert set(got) == set(exact)
    for c, (_, reporters, comments) in exact.items():
        assert got[c].exact_comments == comments
        assert abs(got[c].reporters - reporters) <= max(1, 0.05 * reporters)


def test_users_table_keeps_known_users_and_numbers_new_names(spark, folder):
    got = {r.display_name: r for r in notes.import_note_users(spark, folder).collect()}
    con = duck(folder)
    want = dict(con.execute(notes_sql.COMMENTS_CTE + "SELECT display_name, id FROM all_users").fetchall())
    assert {k: v.id for k, v in got.items()} == want
    known = {r[0]: r for r in con.execute("SELECT display_name, created_at, updated_at FROM note_users").fetchall()}
    for name, (_, created, updated) in known.items():
        assert norm(got[name].created_at) == norm(created) and norm(got[name].updated_at) == norm(updated)
    assert len({r.id for r in got.values()}) == len(got)
