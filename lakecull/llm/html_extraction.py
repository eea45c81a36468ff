"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

With its markup stripped, a page is a sequence of mostly blank or short lines. The sliding-window sum of their lengths
rises sharply where the article begins (``surge``) and drops to zero where it ends (``dive``). The region in between is
kept. Link text is not counted, so menus and link lists never start a region, regardless of their markup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.llm.html_lines import Line, extract_lines
from lakecull.llm.tables import unnest_columns, nest_columns
from lakecull.llm.tasks import text_udf

_EXTRACTED_SCHEMA = pa.schema({"text": pa.string(), "n_chars": pa.int64()})

# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"""(?: (?:\d+\ )? (?:reader\ )? (?:comments?|kommentare?|commentaires?|comentarios?) (?:\ \(\d+\))?
    | \d+\ (?:responses?|reply|replies) | leave\ a\ (?:comment|reply) ) \ ?:?""",
    re.IGNORECASE | re.VERBOSE,
)


class TextRegion(NamedTuple):
    """The line range from ``surge`` to ``dive`` (exclusive), with its total ``length`` and ``peak`` window sum."""

    surge: int
    dive: int
    length: int
    peak: int


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for separating the main text from boilerplate.

    Attributes:
        window: sliding window size, in lines. This many consecutive blank lines end a region.
        min_peak: minimum peak window sum for a region to qualify. The main region always qualifies, however short.
        min_share: minimum length for another region to be included, as a fraction of the main region's length.
        headline_length: minimum effective length of a headline that is directly followed by text, which lets a short
            article outrank a notice.
    """

    window: int = 3
    min_peak: int = 160
    min_share: float = 0.4
    headline_length: int = 240

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("the window must have at least one line")

    def main_text(self, html: str) -> str:
        """Return the text blocks from the first through the last qualifying region, joined by single spaces."""
        lines = self._before_comments(extract_lines(html, self.window))
        if not (
            regions := self._counting(list(self.stretches(self._lengths(lines))), lines)
        ):
            return ""
        content_lines = [
            line
            for region in regions
            for line in lines[region.surge : region.dive]
            if line.text
        ]
        previous_line = next(
            (line for line in reversed(lines[: regions[0].surge]) if line.text), Line()
        )
        if (
            previous_line.headline
            and previous_line.length
            and not any(line.headline for line in content_lines)
        ):
            content_lines.insert(0, previous_line)
        return " ".join(line.text for line in content_lines)

    def stretches(self, lengths: Sequence[int]) -> Iterator[TextRegion]:
        """Yield a region for each run of non-empty windows. A window is indexed by its last line."""
        prefix_sums = [0] * self.window + list(
            accumulate([*lengths, *[0] * (self.window - 1)])
        )
        window_sums = (
            end_sum - start_sum
            for start_sum, end_sum in zip(prefix_sums, prefix_sums[self.window :])
        )
        position = 0
        for has_text, run in groupby(window_sums, bool):
            windows = list(run)
            if has_text:
                end = position + len(windows) - self.window + 1
                yield TextRegion(
                    position, end, sum(windows) // self.window, max(windows)
                )
            position += len(windows)

    def _before_comments(self, lines: Sequence[Line]) -> Sequence[Line]:
        """Return the lines before the comment section, which may be longer than the main text.

        The section's heading must be next to a gap, outside any article, and preceded by at least ``min_peak``
        characters since the last headline. A chapter titled "Comments" has text on both sides, so it is kept.
        """
        start = max(
            (index + 1 for index, line in enumerate(lines) if line.headline), default=0
        )
        text_length = 0
        for index, line in enumerate(lines[start:], start):
            is_candidate = (
                line.subheading and not line.in_article and text_length >= self.min_peak
            )
            if is_candidate and _COMMENTS_HEADING.fullmatch(line.text):
                adjacent_windows = (
                    lines[max(index - self.window, 0) : index],
                    lines[index + 1 : index + 1 + self.window],
                )
                if not all(
                    any(neighbor.text for neighbor in window)
                    for window in adjacent_windows
                ):
                    return lines[:index]
            text_length += line.length
        return lines

    def _counting(
        self, regions: Sequence[TextRegion], lines: Sequence[Line]
    ) -> Sequence[TextRegion]:
        """Return the regions from the first through the last one that is comparable to the main region.

        The main region is the longest, with priority given to articles that have a headline. If it has a headline,
        earlier regions are excluded. If it is inside an ``<article>``, regions outside an article do not qualify.
        """
        if not regions:
            return []
        has_headline = [
            any(line.headline for line in lines[region.surge : region.dive])
            for region in regions
        ]
        in_article = [lines[region.surge].in_article for region in regions]
        main_index = max(
            range(len(regions)),
            key=lambda index: (
                has_headline[index] and in_article[index],
                regions[index].length,
            ),
        )
        selected_indices = [main_index] + [
            index
            for index in range(
                main_index if has_headline[main_index] else 0, len(regions)
            )
            if regions[index].peak >= self.min_peak
            and regions[index].length >= self.min_share * regions[main_index].length
            and in_article[index] >= in_article[main_index]
        ]
        return regions[min(selected_indices) : max(selected_indices) + 1]

    def _lengths(self, lines: Sequence[Line]) -> list[int]:
        """Return the effective length of each line.

        A link-only line counts as 1 within a run of mostly plain text, so that it does not end the region.
        """
        lengths = []
        for _, run in groupby(lines, lambda line: bool(line.text)):
            run = list(run)
            min_length = int(
                2 * sum(line.length for line in run)
                > sum(len(line.text) for line in run)
            )
            for line, next_line in pairwise([*run, Line()]):
                is_leading_headline = line.headline and line.length and next_line.length
                lengths.append(
                    max(
                        line.length,
                        self.headline_length if is_leading_headline else min_length,
                    )
                )
        return lengths


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length ``n_chars``, without a shuffle.

    Character references are decoded, and whitespace is collapsed to single spaces. Pages of any length are parsed in
    full, in linear time. A null or empty page, or one with only links and boilerplate, produces an empty string. If
    short regions tie on length, the first is used. Duplicate rows are preserved, and the output columns overwrite
    existing columns with the same names.
    """

    def extract_batch(html_batch: Sequence[bytes]) -> tuple[list[str], list[int]]:
        texts = [config.main_text(html.decode(errors="replace")) for html in html_batch]
        return texts, list(map(len, texts))

    extracted = text_udf(pages.sparkSession, extract_batch, _EXTRACTED_SCHEMA)(
        F.col("html").cast("string")
    )
    output_columns = {
        name: F.col("extracted")[name] for name in _EXTRACTED_SCHEMA.names
    }
    return unnest_columns(
        nest_columns(pages, extracted=extracted), **output_columns
    ).drop("html")
