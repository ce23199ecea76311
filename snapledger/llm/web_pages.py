"""Extract the visible text, declared language and URL components of web pages."""

from __future__ import annotations

import html

import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that are never rendered, and those that hold site boilerplate rather than the page's main content.
_HIDDEN_TAGS = ("script", "style", "template", "noscript")
_BOILERPLATE_TAGS = ("nav", "footer", "aside")
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?(?P<code>[a-z]{2,3})(?:[^a-z]|$)""",
    r"""(?i)<meta\b[^>]*?(?:content-language|og:locale)[^>]*?content\s*=\s*["']?(?P<code>[a-z]{2,3})(?:[^a-z]|$)""",
)
# Second-level labels under which country-code TLDs register domains, as in "example.co.uk".
_SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gob", "gouv", "gov", "net", "org")


def extract_visible_text(pages: pa.Array) -> pa.Array:
    """Return each page's text with markup stripped. Boilerplate is kept only if the page has no other text."""

    def strip_pattern(column: pa.Array, pattern: str) -> pa.Array:
        return pc.replace_substring_regex(column, f"(?is){pattern}", " ")

    def build_element_pattern(tags: tuple[str, ...]) -> str:
        return "|".join(rf"<{tag}\b.*?</{tag}\s*>" for tag in tags)

    visible_html = strip_pattern(
        pages, rf"<!--.*?-->|{build_element_pattern(_HIDDEN_TAGS)}"
    )
    main_text = strip_pattern(
        visible_html, rf"{build_element_pattern(_BOILERPLATE_TAGS)}|<[^>]*>"
    )
    has_no_letters = pc.invert(pc.match_substring_regex(main_text, r"\pL"))
    text = pc.replace_with_mask(
        main_text,
        has_no_letters,
        strip_pattern(visible_html.filter(has_no_letters), "<[^>]*>"),
    )
    return pa.array([html.unescape(page) for page in text.to_pylist()], pa.string())


def extract_declared_language(pages: pa.Array) -> pa.Array:
    """Return the lowercase primary language subtag declared in each page's markup, or null if there is none."""
    codes = (
        pc.struct_field(pc.extract_regex(pages, pattern), "code")
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return pc.ascii_lower(pc.coalesce(*codes))


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        F.trim(url),
        r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?([^/?#:\s]*)",
        1,
    )
    return F.nullif(F.btrim(F.lower(host), F.lit(".")), F.lit(""))


def extract_registered_domain(host: Column) -> Column:
    """Return a host's registered domain, or the host itself if it is an IP address or a single label."""
    domain_pattern = rf"(?:^|\.)([^.]+\.(?:(?:{'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z]{{2}}|[a-z][^.]*))$"
    return F.coalesce(
        F.nullif(F.regexp_extract(host, domain_pattern, 1), F.lit("")), host
    )


def extract_tld(host: Column) -> Column:
    """Return a host's TLD if it has two or three letters, else an empty string. Cardinality is below 20,000."""
    return F.coalesce(F.regexp_extract(host, r"\.([a-z]{2,3})$", 1), F.lit(""))
