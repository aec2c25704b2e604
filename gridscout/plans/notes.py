"""Note jobs: the import, its tables and the reports over them.

Each function takes (spark, data_dir) and returns a DataFrame; parameters
have defaults. ``as_of`` defaults to the time of the latest fetch run in the
feed, the moment the data describes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridscout.functions import geo
from gridscout.functions.text import contains_any_ci, keyword_hits
from gridscout.operators import notes as N
from gridscout.operators import tiles as TL
from gridscout.operators.countries import assign_country
from gridscout.operators.keywords import keyword_catalog as _catalog
from gridscout.operators.stats import exact_group_median, top_k_per_group
from gridscout.plans.context import NoteInputs
from gridscout.plans.imports import import_notes_to_store
from gridscout.scratch import Scratch

# Words the note reports look for in comment bodies, matched as
# case-insensitive substrings.
OUTAGE_WORDS = ("outage", "apagón", "panne", "停电")
OUTAGE_RANKING_WORDS = ("outage", "blackout", "apagón", "panne")
MAPPING_ISSUE_WORDS = ("missing", "wrong", "incorrect", "error")
# Language label of a power note from its joined keywords, first match wins.
LANGUAGE_RULES = (("apagón", "Spanish"), ("panne", "French"), ("停电", "Chinese"),
                  ("энергия", "Russian"), ("كهرباء", "Arabic"))
OTHER_LANGUAGE = "English/Other"


def _as_of(ni: NoteInputs, as_of) -> Column:
    if as_of is None:
        as_of = ni.feed.agg(F.max("fetched_at")).first()[0]
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if isinstance(as_of, _dt.datetime):
        return F.lit(as_of)
    return as_of


def _degrees(df: DataFrame) -> DataFrame:
    return (df.withColumn("lat", geo.from_fixed_point(F.col("latitude")))
            .withColumn("lon", geo.from_fixed_point(F.col("longitude"))))


# --- dictionary --------------------------------------------------------------

def keyword_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Built-in keywords then the extra keyword file lines, numbered."""
    return NoteInputs(spark, base).dictionary


def keyword_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Built-in keywords in code-point order with their total count."""
    return _catalog(NoteInputs(spark, base).t.power_keywords)


# --- per feed row -------------------------------------------------------------

def note_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows the import rejects, with the first failed check."""
    return N.quarantine(NoteInputs(spark, base).feed)


def note_power_tags(spark: SparkSession, base: str) -> DataFrame:
    """Power keywords found in each valid feed row's comment texts."""
    ni = NoteInputs(spark, base)
    v = N.with_power_tags(N.valid_rows(ni.feed), ni.keywords)
    return v.select("run_id", F.col("note_id").alias("id"), "is_power_related", "power_keywords")


def note_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Status, closing time and last update of each valid feed row."""
    v = N.with_lifecycle(N.valid_rows(NoteInputs(spark, base).feed))
    return v.select("run_id", F.col("note_id").alias("id"), F.col("status_n").alias("status"),
                    F.col("created_row").alias("created_at"), "closed_at", "updated_at",
                    F.col("n_comments").alias("comments"))


def _distinct_points(ni: NoteInputs) -> DataFrame:
    return N.valid_rows(ni.feed).select("note_id", "_lat", "_lon", "lat", "lon").dropDuplicates(
        ["note_id", "_lat", "_lon"])


def note_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-point coordinates of valid notes and their degrees back."""
    p = N.with_fixed_point(_distinct_points(NoteInputs(spark, base)))
    return p.select(F.col("note_id").alias("id"), "latitude", "longitude",
                    geo.from_fixed_point(F.col("latitude")).alias("lat_deg"),
                    geo.from_fixed_point(F.col("longitude")).alias("lon_deg"))


def note_tile_ids(spark: SparkSession, base: str) -> DataFrame:
    """Packed zoom-16 tile id with its column and row, per valid note."""
    p = _distinct_points(NoteInputs(spark, base))
    x, y = geo.tile_x(F.col("lon")), geo.tile_y(F.col("lat"))
    return p.select(F.col("note_id").alias("id"), x.alias("tile_x"), y.alias("tile_y"),
                    geo.packed_tile(x, y).alias("tile"))


def note_country_assign(spark: SparkSession, base: str) -> DataFrame:
    """Country of each valid note: the smallest gazetteer box containing it."""
    ni = NoteInputs(spark, base)
    p = N.valid_rows(ni.feed).select(F.col("note_id").alias("id"), "lat", "lon").distinct()
    return assign_country(p, ni.boxes, "lat", "lon")


def note_tile_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch run and map tile: rows returned, valid and power related."""
    ni = NoteInputs(spark, base)
    checked = N.with_checks(ni.feed).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    tagged = N.with_power_tags(checked, ni.keywords)
    valid = F.col("reason").isNull()
    return (tagged.withColumn("tile", geo.tile_id(F.col("lat"), F.col("lon")))
            .groupBy("run_id", "tile")
            .agg(F.count(F.lit(1)).alias("returned"),
                 F.count_if(valid).alias("valid"),
                 F.count_if(valid & F.col("is_power_related")).alias("power"))
            .where(F.col("valid") > 0))


def note_import_summary(spark: SparkSession, base: str) -> DataFrame:
    """Totals of an import over the whole feed, in one pass over the feed:
    runs, valid rows, power-related valid rows and their share."""
    ni = NoteInputs(spark, base)
    tagged = N.with_power_tags(N.with_checks(ni.feed), ni.keywords)
    valid = F.col("reason").isNull()
    totals = tagged.agg(F.count_distinct("run_id").alias("runs"),
                        F.count_if(valid).alias("total_notes"),
                        F.count_if(valid & F.col("is_power_related")).alias("power_notes"))
    pct = F.when(F.col("total_notes") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * F.col("power_notes") / F.col("total_notes"), 1))
    return totals.select("runs", "total_notes", "power_notes", pct.alias("power_percent"),
                         F.lit(len(ni.keywords)).cast("bigint").alias("keyword_count"))


def note_thread_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per note and run: comment count, comments added, status change."""
    return N.thread_changes(NoteInputs(spark, base).feed)


def stale_note_versions(spark: SparkSession, base: str) -> DataFrame:
    """(note, run) rows showing an older thread than an earlier run did."""
    return N.stale_versions(NoteInputs(spark, base).feed)


# --- the import ---------------------------------------------------------------

def import_notes(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The notes table after importing every fetch run of the feed.

    The import writes notes, note_comments and users under ``store`` (by default a
    new folder under the checkpoint root) and commits on the way; given the folder
    of an import that stopped, it goes on from its last commit."""
    return import_notes_to_store(spark, base, store).public_notes()


def import_note_comments(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The note_comments table the import leaves."""
    return import_notes_to_store(spark, base, store).comments


def import_note_users(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The users table after the import."""
    return import_notes_to_store(spark, base, store).users


# --- reports over the notes table ----------------------------------------------

def _power(ni: NoteInputs, only: Column | None = None) -> DataFrame:
    """Power notes. Texts are searched only in the notes that meet the condition ``only``, if given."""
    n = ni.notes() if only is None else ni.notes().where(only)
    return n.where(F.col("is_power_related"))


def power_notes(spark: SparkSession, base: str) -> DataFrame:
    """All power-related notes with all columns."""
    return _power(NoteInputs(spark, base))


def power_notes_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Number of power-related notes per country."""
    return _power(NoteInputs(spark, base)).groupBy("country").agg(F.count(F.lit(1)).alias("notes"))


def notes_by_status_and_country(spark: SparkSession, base: str) -> DataFrame:
    """Notes per (country, status) with the power-related share."""
    n = NoteInputs(spark, base).notes()
    return (n.groupBy("country", "status")
            .agg(F.count(F.lit(1)).alias("notes"), F.count_if("is_power_related").alias("power_notes"))
            .withColumn("power_share", F.col("power_notes") / F.col("notes")))


def top_power_keywords(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k keywords found most often across notes (repeats count again)."""
    n = NoteInputs(spark, base).notes()
    freq = (n.select(F.explode("power_keywords").alias("keyword"))
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("frequency")))
    return freq.orderBy(F.col("frequency").desc(), F.col("keyword").cast("binary").asc()).limit(k)


def recent_power_notes(spark: SparkSession, base: str, as_of=None, days: int = 30) -> DataFrame:
    """Power notes created in the ``days`` days before ``as_of``, newest first."""
    ni = NoteInputs(spark, base)
    t = _as_of(ni, as_of)
    p = _degrees(_power(ni, F.col("created_at") > t - F.make_dt_interval(days=F.lit(days))))
    found = p.select("id", "lat", "lon", "country", "created_at", F.array_join("power_keywords", ", ").alias("keywords"))
    # stored before the sort, which samples its input first, or all notes would be shuffled and searched twice
    return Scratch(spark, "recent_notes").keep(found).orderBy(F.col("created_at").desc())


def notes_open_or_recently_closed(spark: SparkSession, base: str, as_of=None, days: int = 7) -> DataFrame:
    """Open notes, plus notes closed within ``days`` days before ``as_of``
    (0: open only; -1: every note)."""
    ni = NoteInputs(spark, base)
    n = ni.notes()
    if days == -1:
        keep = F.lit(True)
    elif days > 0:
        t = _as_of(ni, as_of)
        keep = (F.col("status") == "open") | F.coalesce(
            F.col("closed_at") >= t - F.make_dt_interval(days=F.lit(days)), F.lit(False))
    else:
        keep = F.col("status") == "open"
    return n.where(keep).select("id", "status", "closed_at", "updated_at", "country")


def keyword_language_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Power notes per language label derived from their keywords."""
    p = _power(NoteInputs(spark, base))
    return p.groupBy(_language(F.col("power_keywords")).alias("language")).agg(F.count(F.lit(1)).alias("notes"))


def keyword_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Unordered pairs of distinct keywords found together in a note.

    Pairs are formed inside each note's own keyword set (bounded by the
    dictionary), then counted with a partial aggregation."""
    n = NoteInputs(spark, base).notes()
    s = n.select(F.array_sort(F.array_distinct("power_keywords")).alias("k")).where(F.size("k") >= 2)
    size = F.size("k")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), size - 1),
        lambda i: F.transform(F.slice("k", i + 1, size), lambda b: F.struct(
            F.element_at("k", i).alias("first"), b.alias("second")))))
    return (s.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("notes")))


def note_resolution_times(spark: SparkSession, base: str) -> DataFrame:
    """Per country: closed notes, power ones, median and max days open."""
    n = NoteInputs(spark, base).notes().where((F.col("status") == "closed") & F.col("closed_at").isNotNull())
    days = (F.unix_micros("closed_at") - F.unix_micros("created_at")) / F.lit(86_400_000_000.0)
    d = n.withColumn("days", days)
    agg = d.groupBy("country").agg(F.count(F.lit(1)).alias("closed"),
                                   F.count_if("is_power_related").alias("power_closed"),
                                   F.max("days").alias("max_days"))
    med = exact_group_median(d, "country", "days", "median_days")
    return (agg.join(med, agg["country"].eqNullSafe(med["country"]), "left")
            .select(agg["country"], "closed", "power_closed", "median_days", "max_days"))


def tile_note_density(spark: SparkSession, base: str) -> DataFrame:
    """Notes per zoom-16 tile column and row, densest first."""
    n = _degrees(NoteInputs(spark, base).notes())
    return (n.groupBy(geo.tile_x(F.col("lon")).alias("tile_x"), geo.tile_y(F.col("lat")).alias("tile_y"))
            .agg(F.count(F.lit(1)).alias("notes"), F.count_if("is_power_related").alias("power_notes"))
            .orderBy(F.col("notes").desc(), "tile_x", "tile_y"))


# --- reports over notes and comments -----------------------------------------------

def _note_comments(ni: NoteInputs) -> DataFrame:
    """The notes table with each note's own comments (array ``thread``); nothing is joined or written."""
    cand = N.batch_candidates(N.valid_rows(ni.feed))
    notes = N.notes_from_candidates(cand, ni.keywords, ni.boxes, "comments")
    return notes.withColumn("thread", N.kept_comments(N.comment_list(notes)))


def _power_comments(ni: NoteInputs) -> DataFrame:
    """One row (country, comment columns) per comment of a power note."""
    return _note_comments(ni).where(F.col("is_power_related")).select("country", F.inline("thread"))


def notes_with_comments(spark: SparkSession, base: str) -> DataFrame:
    """Each power note with each comment, newest notes first."""
    j = _degrees(_note_comments(NoteInputs(spark, base)).where(F.col("is_power_related")))
    return (j.select("id", "lat", "lon", "country", "created_at", "status",
                     F.array_join("power_keywords", ", ").alias("keywords"), F.explode_outer("thread").alias("c"))
            .select("id", "lat", "lon", "country", "created_at", "status", "keywords",
                    "c.comment_idx", "c.body", F.col("c.created_at").alias("comment_at"))
            .orderBy(F.col("created_at").desc()))


def _language(found_keywords: Column) -> Column:
    """Language label of an array of found keywords."""
    text = F.lower(F.array_join(found_keywords, ", "))
    label = F.lit(OTHER_LANGUAGE)
    for word, lang in reversed(LANGUAGE_RULES):
        label = F.when(F.coalesce(text.contains(F.lower(F.lit(word))), F.lit(False)), F.lit(lang)).otherwise(label)
    return label


def note_comment_languages(spark: SparkSession, base: str) -> DataFrame:
    """Comments of power notes per language, judged by the keywords in each comment alone."""
    ni = NoteInputs(spark, base)
    body = F.coalesce(F.lower("body"), F.lit(""))
    found = _power_comments(ni).select(geo.let(body, lambda text: keyword_hits(text, ni.keywords)).alias("found"))
    return found.groupBy(_language(F.col("found")).alias("language")).agg(F.count(F.lit(1)).alias("comments"))


def _count_matching(ni: NoteInputs, words, out: str) -> DataFrame:
    j = _power_comments(ni)
    return (j.where(contains_any_ci(F.col("body"), words))
            .groupBy("country").agg(F.count(F.lit(1)).alias(out)))


def outage_comments_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Comments of power notes that mention an outage word, per country."""
    return _count_matching(NoteInputs(spark, base), OUTAGE_WORDS, "comments")


def outage_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Countries ranked by outage or blackout comments on power notes."""
    return (_count_matching(NoteInputs(spark, base), OUTAGE_RANKING_WORDS, "outage_reports")
            .orderBy(F.col("outage_reports").desc()))


def mapping_issue_comments_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Comments of power notes reporting a mapping mistake, per country."""
    return _count_matching(NoteInputs(spark, base), MAPPING_ISSUE_WORDS, "issues")


def top_note_reporters(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per country, the k authors with most comments on power notes.

    Comments are first counted per (country, author) with a partial
    aggregation; only those per-author rows are ranked per country."""
    per_author = (_power_comments(NoteInputs(spark, base)).where(F.col("author_name").isNotNull())
                  .groupBy("country", F.col("author_name").alias("display_name"))
                  .agg(F.count(F.lit(1)).alias("comments"),
                       F.count_if(F.col("event") == "opened").alias("opened")))
    order = [F.col("comments").desc(), F.col("display_name").cast("binary").asc()]
    ranked = top_k_per_group(per_author, ["country"], order, k, salt_by="display_name")
    return ranked.select("country", "rank", "display_name", "comments", "opened")


def approx_distinct_reporters_by_country(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct comment authors per country (HyperLogLog++).

    A display name stands for one user, so names are counted."""
    comments = _note_comments(NoteInputs(spark, base)).select("country", F.inline("thread"))
    return (comments.where(F.col("author_name").isNotNull())
            .groupBy("country")
            .agg(F.approx_count_distinct("author_name", rsd).alias("reporters"),
                 F.count(F.lit(1)).alias("exact_comments")))


# --- request tiles ---------------------------------------------------------------

def country_bbox_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each gazetteer name resolved to the box of its best hit."""
    return NoteInputs(spark, base).boxes


def country_tiles(spark: SparkSession, base: str, size: float = 0.5, max_tiles: int | None = None) -> DataFrame:
    """Each country box split into the request tiles of the note fetch."""
    return TL.country_tiles(NoteInputs(spark, base).boxes, size, max_tiles)


def _assigned(ni: NoteInputs, size: float = 0.5) -> DataFrame:
    n = _degrees(ni.notes()).select("id", "lat", "lon", "updated_at")
    return TL.assign_to_tiles(n, ni.boxes, "lat", "lon", size)


def tile_note_assignment(spark: SparkSession, base: str, size: float = 0.5) -> DataFrame:
    """Every (note, country, request tile) whose tile contains the note."""
    return _assigned(NoteInputs(spark, base), size).select("id", "name", "tile_idx")


def tile_top_notes(spark: SparkSession, base: str, k: int = 10_000) -> DataFrame:
    """At most k most recently updated notes per request tile."""
    return TL.top_notes_per_tile(_assigned(NoteInputs(spark, base)), k)


def adaptive_note_tiles(spark: SparkSession, base: str, cap: int = 10_000, max_depth: int = 12) -> DataFrame:
    """Country boxes quartered until no tile holds more than ``cap`` notes."""
    ni = NoteInputs(spark, base)
    n = _degrees(ni.notes()).select("lat", "lon")
    return TL.adaptive_tiles(n, ni.boxes, cap, max_depth)


def note_keyword_languages(spark: SparkSession, base: str) -> DataFrame:
    """Power notes per dictionary language of the keywords found in them.

    A note counts for every language (en, es, fr, ru, zh, ar, tech, or 'file'
    for the extra keyword file) of which it holds at least one distinct found
    keyword; keywords counts those (note, keyword) pairs. Unlike the label
    rule of keyword_language_distribution, which looks for five marker words,
    this reads the language of each dictionary entry."""
    ni = NoteInputs(spark, base)
    langs = ni.dictionary.select("keyword", "lang").distinct()
    found = (ni.notes().where(F.col("is_power_related"))
             .select("id", F.explode(F.array_distinct("power_keywords")).alias("keyword")))
    pairs = found.join(F.broadcast(langs), "keyword")
    return pairs.groupBy("lang").agg(F.count_distinct("id").alias("notes"), F.count(F.lit(1)).alias("keywords"))
