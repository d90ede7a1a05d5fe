"""Regex-based reference implementation of span query reports."""

import re
from collections.abc import Callable, Mapping
from hashlib import sha256

Rules = Mapping[str, tuple[str, Callable[[re.Match], bool]]]


def find_reference_spans(text: str | None, rules: Rules) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def build_reference_report(row: dict, rules: Rules) -> tuple:
    spans = find_reference_spans(row["text"], rules)
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in rules)
    return row["doc_id"], *counts, sha256(serialized.encode()).hexdigest(), serialized
