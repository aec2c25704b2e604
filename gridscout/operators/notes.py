"""Map notes: validation, enrichment and the upsert into the note tables.

A feed row is one note as one fetch run returned it (all fields text). The
import keeps three tables:

* ``notes``: one row per valid note id, from the row of the highest run (the
  *winning* row), ``created_at`` from the lowest run;
* ``note_comments``: the comments of each note's winning row, replacing the
  comments of the row it superseded;
* ``users``: known authors plus one new row per unseen display name.

``changes`` are what a batch of feed rows adds to these tables: the winning row
of each of its notes, their comments and new authors. ``merged`` reads the tables
from the changes of any number of batches, by the rule that also picks the winner
within a batch. Storing a batch thus costs no more than its own size, whatever is
stored already. Notes keep the winning run, a content hash (a deterministic
tie-break between differing rows of one run) and the lowest run seen, so rows that
arrive late never overwrite a newer winner and applying the same runs twice
changes nothing.

Rows may come from documents instead of runs. They then have a ``place`` within
their run (the document), by which the last one wins, and a ``country``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from gridscout.functions import geo
from gridscout.functions.text import joined_texts, keyword_hits
from gridscout.functions.timeparse import parse_note_time
from gridscout.operators.countries import assign_country
from gridscout.schemas import NOTE_COMMENTS, NOTES, NOTE_USERS
from gridscout.operators.stats import global_positions

QUARANTINE_REASONS = ("missing_id", "bad_id", "missing_coordinate", "bad_coordinate",
                      "missing_date", "bad_date")

_WS = " \t\n\x0b\f\r"
_INT = r"^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

RAW_FIELDS = ["_lat", "_lon", "id", "date_created", "status", "comments"]


def _trimmed(c: str) -> Column:
    return F.btrim(F.col(c), F.lit(_WS))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (_trimmed(c) == "")


def _missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def with_checks(feed: DataFrame) -> DataFrame:
    """Add parsed fields (note_id, lat, lon, created_row) and ``reason``, the
    first failed check or NULL for a valid row."""
    id_t = _trimmed("id")
    lat_t = _trimmed("_lat")
    lon_t = _trimmed("_lon")
    note_id = F.when(id_t.rlike(_INT), id_t.try_cast("bigint"))
    lat = F.when(lat_t.rlike(_NUM), lat_t.try_cast("double"))
    lon = F.when(lon_t.rlike(_NUM), lon_t.try_cast("double"))
    created = parse_note_time(F.col("date_created"))
    df = feed.select("*", note_id.alias("note_id"), lat.alias("lat"), lon.alias("lon"),
                     created.alias("created_row"))
    reason = (F.when(_blank("id"), "missing_id")
              .when(F.col("note_id").isNull(), "bad_id")
              .when(_missing(F.col("_lat")) | _missing(F.col("_lon")), "missing_coordinate")
              .when(F.col("lat").isNull() | F.col("lon").isNull(), "bad_coordinate")
              .when(F.col("date_created").isNull() | (F.col("date_created") == ""), "missing_date")
              .when(F.col("created_row").isNull(), "bad_date"))
    return df.withColumn("reason", reason)


def quarantine(feed: DataFrame) -> DataFrame:
    """Rows the import rejects, with the first failed check."""
    return (with_checks(feed).where(F.col("reason").isNotNull())
            .select("run_id", "id", "_lat", "_lon", "date_created", "reason"))


def valid_rows(feed: DataFrame) -> DataFrame:
    return with_checks(feed).where(F.col("reason").isNull()).drop("reason")


def comment_list(df: DataFrame) -> Column:
    return F.col("comments.comment")


def with_lifecycle(df: DataFrame) -> DataFrame:
    """status, closed_at, updated_at and the comment count of each row.

    closed_at is the date of the *last* comment in list order whose action is
    'closed' (not the latest date), only when the status is 'closed'."""
    comments = F.col("events") if "events" in df.columns else comment_list(df)
    status = F.when(F.col("status").isNull() | (F.col("status") == ""), F.lit("open")).otherwise(F.col("status"))
    closing = F.filter(comments, lambda c: c["action"] == "closed")
    last_close = F.try_element_at(closing, F.lit(-1))["date"]
    comment_times = F.transform(comments, lambda c: parse_note_time(c["date"]))
    updated = F.greatest(F.col("created_row"), F.array_max(comment_times))
    n = F.coalesce(F.size(comments), F.lit(0)).cast("int")
    # the closing date is materialised once, then parsed
    staged = df.select("*", status.alias("status_n"), last_close.alias("_close_text"),
                       updated.alias("updated_at"), n.alias("n_comments"))
    closed_at = F.when(F.col("status_n") == "closed", parse_note_time(F.col("_close_text")))
    return staged.withColumn("closed_at", closed_at).drop("_close_text")


def with_power_tags(df: DataFrame, keywords: list[str]) -> DataFrame:
    """power_keywords (found dictionary entries, in order) and the flag.

    The note text is bound once, so that it is built once per row and not once
    per keyword, also where a filter on the flag is pushed down."""
    texts = F.col("texts") if "texts" in df.columns else comment_list(df)["text"]
    hits = geo.let(joined_texts(texts), lambda text: keyword_hits(text, keywords))
    return (df.withColumn("power_keywords", hits)
            .withColumn("is_power_related", F.size("power_keywords") > 0))


def with_fixed_point(df: DataFrame) -> DataFrame:
    return (df.withColumn("latitude", geo.fixed_point(F.col("lat")))
            .withColumn("longitude", geo.fixed_point(F.col("lon"))))


def row_hash() -> Column:
    """Deterministic content hash of a raw feed row (tie-break within a run)."""
    return F.xxhash64(*[F.col(c) for c in RAW_FIELDS])


# --- note state -------------------------------------------------------------

STATE_EXTRA = [("win_run", T.LongType()), ("win_len", T.IntegerType()), ("win_hash", T.LongType()),
               ("first_run", T.LongType())]
NOTE_STATE = T.StructType(NOTES.fields + [T.StructField(n, t) for n, t in STATE_EXTRA])


@dataclass
class NoteState:
    """The three note tables; ``notes`` carries the bookkeeping columns."""
    notes: DataFrame
    comments: DataFrame
    users: DataFrame

    def public_notes(self) -> DataFrame:
        return self.notes.select(*NOTES.fieldNames())


def empty_state(spark: SparkSession, users: DataFrame | None = None) -> NoteState:
    u = users if users is not None else spark.createDataFrame([], NOTE_USERS)
    return NoteState(spark.createDataFrame([], NOTE_STATE), spark.createDataFrame([], NOTE_COMMENTS),
                     u.select(*NOTE_USERS.fieldNames()))


def thread_length() -> Column:
    """Number of comments of a raw feed row (0 without a comment list)."""
    return F.coalesce(F.size(F.col("comments.comment")), F.lit(0)).cast("int")


def split_threads(valid: DataFrame) -> DataFrame:
    """Add the comments in two parts: ``texts``, and ``events`` with their dates and actions."""
    events = F.transform(comment_list(valid), lambda c: F.struct(c["date"].alias("date"), c["action"].alias("action")))
    return valid.select("*", comment_list(valid)["text"].alias("texts"), events.alias("events"))


def batch_candidates(valid: DataFrame, *parts: list[str]) -> DataFrame:
    """Per note id of a batch: the winning row, without the texts that it was
    parsed from, and the run and creation time of its lowest-run row.

    The winner is the row of the highest run; among differing rows of that
    run, the one with the longest thread (a stale copy shows an older,
    shorter thread), then the highest content hash.

    One shuffle on id, which carries at most one row, with its thread, per id
    and map task. With the columns in several ``parts``, it carries only the parts
    that are read later; columns in one part always travel together."""
    placed = "place" in valid.columns
    if not parts:
        parts = (["lat", "lon", "created_row", "status", "comments", *(["country"] if "country" in valid.columns else [])],)
    keyed = valid.select("note_id", "run_id", *[c for part in parts for c in part], row_hash().alias("h"),
                         (F.col("place") if placed else thread_length()).alias("n"))
    order = F.struct("run_id", "n", "h")
    agg = keyed.groupBy("note_id").agg(
        F.max(order).alias("win"), F.min(F.struct("run_id", *(["n"] if placed else []), "created_row")).alias("first"),
        *[F.max_by(F.struct(*part), order).alias(f"w{k}") for k, part in enumerate(parts)],
    )
    return agg.select(
        "note_id",
        F.col("win.run_id").alias("win_run"), F.col("win.n").alias("win_len"), F.col("win.h").alias("win_hash"),
        F.col("first.run_id").alias("first_run"), F.col("first.created_row").alias("first_created"),
        *[F.col(f"w{k}.{c}").alias(c) for k, part in enumerate(parts) for c in part],
    )


def notes_from_candidates(cand: DataFrame, keywords: list[str], boxes: DataFrame | None, *also: str) -> DataFrame:
    """Note-table rows (plus bookkeeping and the columns ``also``) derived from winning rows.

    The country is looked up in ``boxes``; without them, the rows have it already."""
    df = with_fixed_point(with_power_tags(with_lifecycle(cand), keywords))
    if boxes is not None:
        df = assign_country(df, boxes, "lat", "lon")
    return df.select(
        F.col("note_id").alias("id"), "latitude", "longitude",
        geo.tile_id(F.col("lat"), F.col("lon")).alias("tile"), "country",
        F.col("first_created").alias("created_at"), "updated_at",
        F.col("status_n").alias("status"), "closed_at", "is_power_related", "power_keywords",
        "win_run", "win_len", "win_hash", "first_run", *also,
    )


def kept_comments(comments: Column) -> Column:
    """The comments of a row's thread that are kept, as an array of structs.

    Kept: comments whose date is non-empty and parses. comment_idx counts
    dropped comments too. body is '' for a missing text and NULL for an empty
    one; event defaults to 'commented'."""
    def read(c: Column, i: Column) -> Column:
        author = F.when(~_empty(c["uid"]) & ~_empty(c["user"]), c["user"])
        body = F.when(c["text"].isNull(), F.lit("")).when(c["text"] != "", c["text"])
        return F.struct(i.cast("int").alias("comment_idx"), author.alias("author_name"), body.alias("body"),
                        F.when(c["date"] != "", parse_note_time(c["date"])).alias("created_at"),
                        F.coalesce(c["action"], F.lit("commented")).alias("event"), F.lit(True).alias("visible"))

    return F.filter(F.transform(comments, read), lambda c: c["created_at"].isNotNull())


def comments_from_candidates(cand: DataFrame) -> DataFrame:
    """Comment rows of winning rows (before author ids are resolved)."""
    return cand.select("note_id", F.inline(kept_comments(comment_list(cand))))


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def author_names(valid: DataFrame) -> DataFrame:
    """Distinct author display names in comments of valid rows whose date
    parses and whose uid and user are both non-empty."""
    c = F.explode(comment_list(valid)).alias("c")
    ex = valid.select(c)
    ok = (~_empty(F.col("c.uid")) & ~_empty(F.col("c.user"))
          & parse_note_time(F.col("c.date")).isNotNull())
    return ex.where(ok).select(F.col("c.user").alias("display_name")).distinct()


def new_users(users: DataFrame, names: DataFrame, import_time: Column) -> DataFrame:
    """One row per name that is not yet a display_name of ``users``.

    New ids follow the largest existing id, numbered in display-name order
    (UTF-8 byte order), so a rerun on the same input gives the same ids. The
    numbering is distributed (see ``global_positions``)."""
    new = names.join(users.select("display_name"), "display_name", "left_anti")
    base = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = global_positions(new, [F.col("display_name").cast("binary")])
    return numbered.select(
        (F.lit(base) + F.col("pos") + 1).cast("bigint").alias("id"),
        "display_name", import_time.alias("created_at"), import_time.alias("updated_at"))


def resolve_authors(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Fill author_id from the users table by exact display name."""
    lookup = users.select(F.col("display_name").alias("author_name"), F.col("id").alias("author_id"))
    joined = comments.join(lookup, "author_name", "left")
    return joined.select(*NOTE_COMMENTS.fieldNames())


def changes(winners: DataFrame, names: DataFrame | None, users: DataFrame, keywords: list[str], boxes: DataFrame | None,
            import_time: Column | None = None) -> NoteState:
    """What a batch adds to the note tables, given its winning rows (``batch_candidates``) and the names of its
    authors (None: all are known). Authors are get-or-create by display name: ``users`` are those known so far."""
    import_time = import_time if import_time is not None else F.current_timestamp()
    known = users.select(*NOTE_USERS.fieldNames())
    added = known.where(F.lit(False)) if names is None else new_users(users, names, import_time)
    known = known.unionByName(added)
    return NoteState(notes_from_candidates(winners, keywords, boxes).select(*NOTE_STATE.fieldNames()),
                     resolve_authors(comments_from_candidates(winners), known), added)


def merged(notes: DataFrame, comments: DataFrame, users: DataFrame) -> NoteState:
    """The note tables from the changes of several batches, each row tagged with its batch's ``version``.

    Of each note the row with the highest (run, thread length, hash) key stands, with the comments that came with
    it; created_at comes from the lowest run of all. Of equal rows the first version's stands."""
    rest = [c for c in NOTE_STATE.fieldNames() if c not in ("id", "created_at", "first_run")]
    order = F.struct("win_run", "win_len", "win_hash", -F.col("version"))
    best = notes.groupBy("id").agg(F.max_by(F.struct(*rest), order).alias("w"),
                                   F.min(F.struct("first_run", "created_at")).alias("first"))
    best = best.select("id", "w.*", "first.*")
    # on its own, as the comments need no more of the notes than which version stands
    standing = notes.groupBy(F.col("id").alias("note_id")).agg(F.max_by("version", order).alias("version"))
    return NoteState(best.select(*NOTE_STATE.fieldNames()),
                     comments.join(standing, ["note_id", "version"], "left_semi").select(*NOTE_COMMENTS.fieldNames()),
                     users.select(*NOTE_USERS.fieldNames()))


def upsert(state: NoteState, batch: DataFrame, keywords: list[str], boxes: DataFrame,
           import_time: Column | None = None) -> NoteState:
    """Apply a batch of raw feed rows to a note state, without storing anything."""
    valid = valid_rows(batch)
    new = changes(batch_candidates(valid), author_names(valid), state.users, keywords, boxes, import_time)

    def both(old: DataFrame, more: DataFrame) -> DataFrame:
        return old.withColumn("version", F.lit(0)).unionByName(more.withColumn("version", F.lit(1)))

    return merged(both(state.notes, new.notes), both(state.comments, new.comments), both(state.users, new.users))


def import_notes(feed: DataFrame, users: DataFrame, keywords: list[str], boxes: DataFrame,
                 import_time: Column | None = None) -> NoteState:
    """Full import of a feed: the upsert of every run into an empty state."""
    spark = feed.sparkSession
    return upsert(empty_state(spark, users), feed, keywords, boxes, import_time)


def import_notes_table(feed: DataFrame, keywords: list[str], boxes: DataFrame) -> DataFrame:
    """The notes table of a full import, without the comment and user steps
    (a single aggregation on note id, then narrow enrichment).

    Places, texts and events are aggregated apart, so that a report that needs no
    closing dates, for example, doesn't shuffle what they are read from."""
    cand = batch_candidates(split_threads(valid_rows(feed)), ["lat", "lon"], ["texts"], ["status", "created_row", "events"])
    return notes_from_candidates(cand, keywords, boxes).select(*NOTES.fieldNames())


def thread_versions(feed: DataFrame) -> DataFrame:
    """One row per (id, run) of valid rows: comment count and status, exact
    repeats once; of differing rows of one run the one the import would pick
    (longest thread, then content hash)."""
    v = with_lifecycle(valid_rows(feed))
    per_run = v.groupBy("note_id", "run_id").agg(
        F.max_by(F.struct("n_comments", "status_n"), F.struct("n_comments", row_hash())).alias("r"))
    return per_run.select(F.col("note_id").alias("id"), "run_id",
                          F.col("r.n_comments").alias("comments"), F.col("r.status_n").alias("status"))


def thread_changes(feed: DataFrame) -> DataFrame:
    """How each note's thread changed since its previous run."""
    w = Window.partitionBy("id").orderBy("run_id")
    v = thread_versions(feed)
    prev_n = F.lag("comments").over(w)
    prev_s = F.lag("status").over(w)
    return v.select(
        "id", "run_id", "comments",
        F.when(prev_n.isNull(), F.col("comments")).otherwise(F.col("comments") - prev_n).cast("int").alias("added"),
        "status",
        F.when(prev_s.isNull(), F.lit(False)).otherwise(F.col("status") != prev_s).alias("status_changed"))


def stale_versions(feed: DataFrame) -> DataFrame:
    """(id, run) rows showing fewer comments than an earlier run already did."""
    w = Window.partitionBy("id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    v = thread_versions(feed)
    # earliest run reaching the largest earlier count: max over (count, -run)
    best = F.max(F.struct(F.col("comments"), (-F.col("run_id")).alias("neg_run"))).over(w)
    return (v.select("id", "run_id", "comments", best.alias("b"))
            .where(F.col("b").isNotNull() & (F.col("comments") < F.col("b.comments")))
            .select("id", "run_id", "comments", (-F.col("b.neg_run")).alias("best_run"),
                    F.col("b.comments").alias("best_comments")))
