"""Find licence notices in documents.

Documents are read as overlapping windows twice as long as the templates they
are compared with, so that every notice lies whole in one window.  A window and
a template that share a MinHash band are a candidate; with 64 bands of one row,
a window that holds 80% of its template is found with a probability above
1 - 10^-5.  Candidates are verified by the exact share of the template's
five-word shingles that the window holds.

The templates are a short list that every task knows; documents are scanned
where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicstar.llm.license_templates import TEMPLATES
from civicstar.llm.shingling import mix, shingle_hashes, slices
from civicstar.session import share_package

CONTAINMENT = 0.8
BANDS = 64
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


class TemplateIndex:
    """Templates by size class, with their shingles and MinHash bands."""

    def __init__(self, templates: list[tuple[str, str]]):
        shingles, counts = shingle_hashes(pa.array([text for _, text in templates], pa.string()))
        self.sets = [np.unique(s) for s in np.split(shingles, np.cumsum(counts)[:-1])]
        self.bands = [np.array([(s * f).min() for f in _FACTORS]) for s in self.sets]
        self.by_class: dict[int, list[int]] = {}
        for i, s in enumerate(self.sets):
            self.by_class.setdefault(int(np.ceil(np.log2(len(s)))), []).append(i)
        # Whether some template of a class has these low bits in a band: one look-up stands for all of them.
        self.maybe = {size: np.zeros((BANDS, 1 << 16), bool) for size in self.by_class}
        for size, members in self.by_class.items():
            for i in members:
                self.maybe[size][np.arange(BANDS), self.bands[i] & np.uint64(0xFFFF)] = True

    def search(self, shingles: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(text, template, first shingle, containment) of every window that holds a template.

        Licences share wording, so a template is left out where all that was found
        of it belongs to a fuller match in the same text.
        """
        ends = np.cumsum(counts)
        candidates: set[tuple[int, int, int]] = set()
        blocks = {}
        for size in self.by_class:
            # Blocks of 2^size shingles, none across two texts; a window is a block and the next one.
            per_text = -(-counts // 2**size)
            first = np.repeat(np.cumsum(per_text) - per_text, per_text)
            starts = np.repeat(ends - counts, per_text) + (np.arange(int(per_text.sum())) - first) * 2**size
            text = np.repeat(np.arange(len(counts)), per_text)
            blocks[size] = (starts, text, np.append(text[1:] == text[:-1], False))
        for band, factor in enumerate(_FACTORS):
            hashed = shingles * factor
            for size, members in self.by_class.items():
                starts, text, joined = blocks[size]
                smallest = np.minimum.reduceat(hashed, starts)
                window = smallest.copy()
                window[:-1] = np.where(joined[:-1], np.minimum(smallest[:-1], smallest[1:]), smallest[:-1])
                hits = np.flatnonzero(self.maybe[size][band][window & np.uint64(0xFFFF)])
                found_here = window[hits]
                for template in members if len(hits) else []:
                    for w in hits[found_here == self.bands[template][band]].tolist():
                        candidates.add((template, size, w))
        matches = []
        for template, size, w in candidates:
            starts, text, _ = blocks[size]
            begin, owner = int(starts[w]), int(text[w])
            held = np.isin(self.sets[template], shingles[begin : min(begin + 2 ** (size + 1), int(ends[owner]))])
            if held.mean() >= CONTAINMENT:
                first = begin - int(ends[owner] - counts[owner])
                matches.append((owner, -int(held.sum()), -float(held.mean()), template, first, frozenset(self.sets[template][held].tolist())))
        found, fuller = [], {}
        for owner, _, share, template, first, held in sorted(matches, key=lambda m: m[:5]):
            if share == -1.0 or not held <= fuller.get(owner, frozenset()):
                fuller[owner] = fuller.get(owner, frozenset()) | held
                found.append((owner, template, first, -share))
        return found


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) and licence found in it.

    ``license`` is the template's identifier, ``containment`` the best share of a
    template's shingles found in one window, and ``first_word`` the number of the
    word where the first such window begins.  NULL and empty texts give no rows;
    repeated rows are reported each.  A template shorter than five words is found
    only where it is the whole text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                best: dict[tuple[int, str], list] = {}
                for text, template, word, share in index.search(*shingle_hashes(part["text"])):
                    found = best.setdefault((text, templates[template][0]), [share, word])
                    best[text, templates[template][0]] = [max(found[0], share), min(found[1], word)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array([text for text, _ in best], pa.int64())),
                        pa.array([name for _, name in best], pa.string()),
                        pa.array([share for share, _ in best.values()], pa.float64()),
                        pa.array([word for _, word in best.values()], pa.int64()),
                    ],
                    ["doc_id", "license", "containment", "first_word"],
                )

    share_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, license string, containment double, first_word bigint"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document announces."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
