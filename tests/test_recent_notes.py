import datetime as dt

from gridscout.plans import notes
from gridscout.schemas import GAZETTEER, KEYWORD_FILE, NOTE_FEED, POWER_KEYWORDS


def _row(run, nid, created, *texts):
    comments = [(created, "1", "ann", "commented", t) for t in texts]
    return (run, dt.datetime(2024, 6, run), "1.0", "1.0", nid, created, "open", (comments,))


def test_recent_power_notes(spark, tmp_path):
    rows = [
        _row(1, "1", "2024-05-20 10:00:00", "power"), _row(1, "1", "2024-05-20 10:00:00", "power"),
        _row(1, "2", "2024-05-31 10:00:00", "power"),
        _row(1, "3", "2024-04-01 10:00:00", "power"), _row(2, "3", "2024-05-30 10:00:00", "power"),  # old by its first run
        _row(2, "4", "2024-05-30 10:00:00", "nothing"), _row(2, "5", "2024-05-30 10:00:00", None), _row(2, None, "2024-05-30 10:00:00", "power"),
        _row(2, "6", "2024-05-03 00:00:00", "power"), _row(2, "7", "2024-05-03 00:00:01", "power"),  # 30 days before, to the second
    ]
    tables = {"note_feed": (rows, NOTE_FEED), "power_keywords": ([(1, "power", "en")], POWER_KEYWORDS),
              "keyword_file": ([], KEYWORD_FILE), "gazetteer": ([("Z", "Z", 1, ["0", "2", "0", "2"])], GAZETTEER)}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = notes.recent_power_notes(spark, str(tmp_path), as_of="2024-06-02 00:00:00")
    assert [(r.id, r.country, r.keywords) for r in found.collect()] == [(2, "Z", "power"), (1, "Z", "power"), (7, "Z", "power")]
    # the sort samples the notes found, not the search of all notes
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
