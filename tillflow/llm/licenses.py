"""Detect license declarations in text using ordered signature rules.

The rules in `license_rules.txt` are regular expressions over tokenized text. Each rule lists keywords, at least one
of which appears in every match. These act as a prefilter, so most texts skip regex matching entirely. When matches
overlap, such as "GPL" and "Lesser GPL version 3", only the highest-priority match is kept.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillflow.llm.batches import Columns, compute_text_metrics, with_struct_fields
from tillflow.llm.segments import bounds_from_lengths
from tillflow.llm.words import ALPHANUMERIC_BYTES, split

SCAN_SCHEMA = """
    n_words bigint, licenses array<string>, score double,
    detections array<struct<label: string, kind: string, confidence: double, start_word: bigint, stop_word: bigint>>
"""

_SHORTHANDS = {
    "LICENSE": "licen[sc]e",
    "VERSION": "(?:version |ver |v ?)?",
    "GAP": "(?:[^ ]+ ){1,8}?",
}


@dataclass(frozen=True)
class Rule:
    """License detection rule. `confidence` is also its priority, and `pinned` rules bypass overlap resolution."""

    label: str
    keywords: tuple[str, ...]
    expression: str
    kind: str
    confidence: float
    pinned: bool = False

    def matches(self, text: str) -> Iterator[re.Match]:
        """Return the matches that start and end on word boundaries."""
        return re.finditer(f"(?<![^ ])(?:{self.expression})(?![^ ])", text)


class Detection(NamedTuple):
    label: str
    kind: str
    confidence: float
    start_word: int
    stop_word: int


def load_rules(path: str | Path | None = None) -> list[Rule]:
    """Load rules from a file in the `license_rules.txt` format, defaulting to the bundled file."""
    rules = []
    for line in (
        Path(path or Path(__file__).with_name("license_rules.txt"))
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, keywords, expression = line.split(maxsplit=2)
            expression = re.sub(
                "|".join(_SHORTHANDS), lambda match: _SHORTHANDS[match[0]], expression
            )
            rules.append(
                Rule(
                    label,
                    tuple(keywords.split(",")),
                    expression,
                    kind,
                    float(confidence),
                )
            )
    return rules


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Scan each row's full text and add `n_words`, `detections`, the sorted distinct `licenses`, and `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII-lowercased and indexed from 0.
    The score is the maximum detection confidence. Texts with no detections, including null or empty texts, get
    empty lists and a score of 0. Ties between overlapping matches go to the earlier rule.
    Duplicate rows get the same results, existing output columns are overwritten, and empty input gives empty output.
    """
    rules = load_rules() if rules is None else rules
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_index[keyword].append(rule_id)
    keywords = pa.array(keyword_index, pa.large_string())
    rule_ids = list(keyword_index.values())

    def scan_batch(texts: pa.Array) -> Columns:
        words = split(pc.ascii_lower(texts), ALPHANUMERIC_BYTES)
        keyword_codes = pc.index_in(words.vocabulary, keywords).fill_null(-1).to_numpy()
        results: list[list[Detection]] = [[] for _ in range(len(texts))]
        for text_id in np.flatnonzero(words.total(keyword_codes >= 0)):
            start, stop = words.bounds[text_id : text_id + 2]
            codes = keyword_codes[words.codes[start:stop]]
            candidate_ids = {
                rule_id
                for keyword in np.unique(codes[codes >= 0])
                for rule_id in rule_ids[keyword]
            }
            results[text_id] = detect(
                words.spell(start, stop),
                [rules[rule_id] for rule_id in sorted(candidate_ids)],
            )
        return {
            "n_words": words.counts,
            "licenses": [
                sorted({detection.label for detection in detections})
                for detections in results
            ],
            "score": [
                max((detection.confidence for detection in detections), default=0.0)
                for detections in results
            ],
            "detections": results,
        }

    return with_struct_fields(documents, compute_text_metrics(scan_batch, SCAN_SCHEMA))


def detect(words: Sequence[str], rules: Iterable[Rule]) -> list[Detection]:
    """Apply the rules to one tokenized text and return the unsuppressed detections, sorted by position."""
    text = " ".join(words)
    matches = [(rule, match) for rule in rules for match in rule.matches(text)]
    if not matches:
        return []
    word_starts = bounds_from_lengths([len(word) + 1 for word in words])
    pinned, unpinned = [], []
    for rule, match in matches:
        start, stop = np.searchsorted(word_starts, match.span()).tolist()
        (pinned if rule.pinned else unpinned).append(
            Detection(rule.label, rule.kind, rule.confidence, start, stop)
        )
    selected = pinned + _resolve_overlaps(_drop_contained(unpinned), len(words))
    return sorted(selected, key=lambda detection: detection.start_word)


def _drop_contained(detections: list[Detection]) -> list[Detection]:
    """Drop detections contained in another of equal or higher confidence, preserving input order."""
    contained, active = set(), []
    for detection in sorted(
        dict.fromkeys(detections),
        key=lambda d: (d.start_word, -d.stop_word, -d.confidence),
    ):
        active = [other for other in active if other.stop_word > detection.start_word]
        containing = (
            other for other in active if other.stop_word >= detection.stop_word
        )
        if any(other.confidence >= detection.confidence for other in containing):
            contained.add(detection)
        active.append(detection)
    return [detection for detection in detections if detection not in contained]


def _resolve_overlaps(detections: list[Detection], word_count: int) -> list[Detection]:
    """Greedily select non-overlapping detections by highest confidence, then longest span, then input order."""
    covered, selected = np.zeros(word_count, bool), []
    for detection in sorted(
        detections, key=lambda d: (-d.confidence, d.start_word - d.stop_word)
    ):
        if not covered[detection.start_word : detection.stop_word].any():
            covered[detection.start_word : detection.stop_word] = True
            selected.append(detection)
    return selected
