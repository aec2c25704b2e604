"""Shared inputs of the note jobs: tables, keyword list and country boxes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridscout.operators import notes as N
from gridscout.operators.countries import country_boxes
from gridscout.operators.keywords import dictionary_keywords, keyword_dictionary
from gridscout.sources.tables import Tables


class NoteInputs:
    """Lazily built inputs of the note jobs of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.t = Tables(spark, base_dir)

    @cached_property
    def dictionary(self) -> DataFrame:
        return keyword_dictionary(self.t.power_keywords, self.t.keyword_file)

    @cached_property
    def keywords(self) -> list[str]:
        return dictionary_keywords(self.dictionary)

    @cached_property
    def boxes(self) -> DataFrame:
        return country_boxes(self.t.gazetteer)

    @property
    def feed(self) -> DataFrame:
        return self.t.note_feed

    def notes(self) -> DataFrame:
        """The notes table of a full import, computed and not stored."""
        return N.import_notes_table(self.feed, self.keywords, self.boxes)
