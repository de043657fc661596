"""Surface statistics of texts, computed over whole texts in Arrow batches.

A word is a run of characters other than space and the control characters
9 to 13. NULL and empty texts have no words and all-zero statistics.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

#: Whole-number statistics returned for each text.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_marks"]


def words(text: str) -> list[bytes]:
    """The words of a text as UTF-8; splitting bytes knows exactly the six ASCII white-space characters."""
    return text.encode("utf-8", "surrogatepass").split()


def repeated_words(tokens: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``window`` words found at least twice in the text."""
    windows = list(zip(*(tokens[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for start, w in enumerate(windows):
        if seen[w] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    if not text:
        return (0,) * len(COUNTS)
    tokens = words(text)
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (
        len(tokens),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(tokens),
        sum(map(str.isupper, text.split())),
        text.count("!") + text.count("?"),
    )


def _statistics(texts: pa.Array) -> pa.Array:
    rows = [statistics(x) for x in texts.to_pylist()]
    columns = zip(*rows) if rows else [()] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=COUNTS)


def text_statistics(text: Column) -> Column:
    """A struct of the whole-number statistics ``COUNTS`` of a text column."""
    return F.arrow_udf(_statistics, ", ".join(f"{c} long" for c in COUNTS))(text)


def shape_features(stats: Column) -> dict[str, Column]:
    """Length-free ratios of a ``text_statistics`` struct; 0 where a text has no words."""
    n = F.greatest(stats["n_words"], F.lit(1)).cast("double")
    return {
        "symbols_per_word": stats["n_symbols"] / n,
        "dup_lines_per_word": stats["n_dup_lines"] / n,
        "repeat_share": stats["n_repeat_words"] / n,
        "upper_share": stats["n_upper_words"] / n,
        "marks_per_word": stats["n_marks"] / n,
    }
