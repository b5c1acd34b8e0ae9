"""Main text extraction based on text-to-tag ratios (Weninger, Hsu and Han, 2010).

Body text has many characters per tag, while menus have few. The per-line ratios are smoothed, which raises the score
of a short line among long ones and lowers that of an isolated notice, and then split into a high and a low cluster.
Lines in the high cluster are marked as content. The content boundaries are then aligned with the element that contains
most of it, which keeps headings and short paragraphs at both ends and excludes other text-heavy regions, such as
reader comments.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronlens.llm.batches import apply_text_kernel
from patronlens.llm.html.lines import LineParser
from patronlens.llm.html.regions import Page


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add ``text`` by applying :func:`main_text` to each row's full ``html``. Null is treated as an empty page."""

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, sigma) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn("text", apply_text_kernel(extract, "string", "html"))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return a page's article blocks in document order, separated by blank lines, or an empty string if there are none.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Malformed markup is
    parsed on a best-effort basis. ``sigma`` is the standard deviation of the smoothing kernel, in lines.
    """
    parser = LineParser()
    parser.feed(_truncate_char_references(html.removeprefix("\N{BYTE ORDER MARK}")))
    parser.close()
    page = Page(parser)
    # Use a log scale so that one very long paragraph does not dominate the others.
    ratios = np.log1p(page.chars / np.maximum([line.tags for line in page.lines], 1))
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    low_mean, high_mean = two_means(smoothed)
    is_content = (ratios > 0) & (
        (smoothed >= (low_mean + high_mean) / 2)
        | (ratios >= min(high_mean, ratios.max()))
    )
    return "\n\n".join(
        page.lines[line_index].text for line_index in page.region(is_content)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means(values: np.ndarray) -> tuple[float, float]:
    """Return the low and high cluster means for the threshold that minimizes within-cluster variance."""
    if len(values) == 1:
        return values[0], values[0]
    prefix_sums = np.cumsum(np.sort(values))
    counts = np.arange(1, len(values))
    low_means = prefix_sums[:-1] / counts
    high_means = (prefix_sums[-1] - prefix_sums[:-1]) / counts[::-1]
    best_split = np.argmax(counts * counts[::-1] * (high_means - low_means) ** 2)
    return low_means[best_split], high_means[best_split]


def _truncate_char_references(html: str) -> str:
    """Truncate decimal character references to eight significant digits, which is already outside the Unicode range.

    Python raises an error when parsing an integer with thousands of digits.
    """
    return re.sub(
        "&#([0-9]{9,})", lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), html
    )
