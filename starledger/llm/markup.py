"""Text and metadata extraction from raw HTML. Malformed markup is best effort and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.llm.texts import ascii_lower, let, collapse_whitespace, text_or_empty

_NOT_PROSE = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style|title|h1|nav|aside|footer)\b.*?(?:</\1\s*>|\z))"
)
_ARTICLE = r"(?is)<(article|main)\b[^<>]*>(.*?)(?:</\1\s*>|\z)"
# Common HTML escape entities. `&amp;` must come last to avoid double unescaping.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def extract_main_text(html: Column | str) -> Column:
    """Extract all article text without headline or boilerplate, falling back to the whole page."""

    def extract_text(page: Column) -> Column:
        articles = F.array_join(F.regexp_extract_all(page, F.lit(_ARTICLE), 2), " ")
        return let(
            _strip_markup(articles),
            lambda text: F.when(text != "", text).otherwise(_strip_markup(page)),
        )

    return let(F.regexp_replace(text_or_empty(html), _NOT_PROSE, " "), extract_text)


def _strip_markup(markup: Column) -> Column:
    text = F.regexp_replace(markup, "<[^<>]*>", " ")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(collapse_whitespace(text))


def extract_declared_language(html: Column | str) -> Column:
    """Return the primary language subtag of the `html` element's `lang` attribute, or null."""
    pattern = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    return F.nullif(ascii_lower(F.regexp_extract(html, pattern, 1)), F.lit(""))
