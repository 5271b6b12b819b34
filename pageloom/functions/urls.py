"""URL parsing expressions. Unlike ``parse_url``, these tolerate the malformed links found in web pages."""

from __future__ import annotations

FETCHABLE_PATTERN = r"(?i)^https?://\P{IsWhite_Space}+\z"
HOST_PATTERN = r"(?i)^(?:https?:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)"
ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"
PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def is_fetchable(url: str) -> str:
    """Check whether the URL is HTTP or HTTPS and contains no whitespace. Return false for null."""
    return f"coalesce({url} RLIKE r'{FETCHABLE_PATTERN}', false)"


def host(url: str) -> str:
    """Extract the lowercase host without the port. Return null for relative and non-HTTP(S) URLs."""
    return f"nullif(lower(regexp_extract({url}, r'{HOST_PATTERN}', 1)), '')"


def path(url: str) -> str:
    """Extract the path, excluding the query string and fragment."""
    return f"regexp_extract({url}, r'{PATH_PATTERN}', 1)"


def resolve_root_relative(link: str, page_url: str) -> str:
    """Prepend the page's scheme and authority to the link if it starts with a single slash."""
    origin = f"regexp_extract(coalesce({page_url}, ''), r'{ORIGIN_PATTERN}', 0)"
    return f"if(startswith({link}, '/') AND NOT startswith({link}, '//'), concat({origin}, {link}), {link})"


def content_type(url: str) -> str:
    """Infer the content type from the URL: report, blog_post or article (the default)."""
    return rf"""CASE
        WHEN {path(url)} RLIKE r'(?i)(^|/)report' THEN 'report'
        WHEN startswith({host(url)}, 'blog.') OR {path(url)} RLIKE r'(?i)(^|/)blog(/|\z)' THEN 'blog_post'
        ELSE 'article' END"""
