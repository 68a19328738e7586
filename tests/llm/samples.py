"""Small synthetic test corpora. All text is generated from random syllables."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate or output columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = "id score count digest start length spans component_id lang_pred row form cut a.b back`tick".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstv" for vowel in "aeiouä"]


class TextGenerator(random.Random):
    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(1, 3)))
            for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def sentences(self, count: int) -> list[str]:
        return [f"{self.text(self.randint(3, 12)).capitalize()}." for _ in range(count)]

    def reworded(self, text: str, num_edits: int) -> str:
        return " ".join(self._edited(text.split(" "), num_edits, lambda: self.words(1)))

    def misspelled(self, text: str, num_edits: int) -> str:
        return "".join(
            self._edited(list(text), num_edits, lambda: [self.choice("cjqwxyz")])
        )

    def _edited(self, tokens: list[str], num_edits: int, generate_tokens) -> list[str]:
        for _ in range(num_edits):
            position = self.randrange(len(tokens) + 1)
            edit_type = self.randrange(3)
            tokens[position : position + (edit_type > 0)] = (
                generate_tokens() if edit_type < 2 else []
            )
        return tokens


def documents(
    spark: SparkSession, rows: Mapping | Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame, adding columns with conflicting names if ``clashing``."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    table = pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    df = spark.createDataFrame(table).coalesce(3)
    return df.select(
        "*",
        *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing),
    )


def with_edge_case_rows(texts: dict[int, str | None]) -> list[tuple]:
    """Return the documents plus a duplicate row, a duplicate id with a truncated text, and a row with a null id."""
    doc_id, text = next(iter(texts.items()))
    return [(doc_id, text[:-1]), *texts.items(), (doc_id, text), (None, text)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens: list | str, width: int) -> set[tuple]:
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def brute_force_clusters(sets: Mapping[Hashable, set], threshold: Fraction) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    clusters = {key: {key} for key in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return {key: min(cluster) for key, cluster in clusters.items()}
