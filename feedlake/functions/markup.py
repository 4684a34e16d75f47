"""Elements and attributes of page text whose markup is escaped, as it stands inside a JavaScript string.

There a quote appears as ``\\"`` and a closing tag as ``<\\/p>``. Line breaks of the page itself are escaped
too, so an element never goes over a real one. Whatever a page cut off in the middle leaves unfinished is
NULL, never the rest of the page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.text import all_matches, first_match

_ANY = r"[^\n]*?"


def start_tag(tag: str, attributes: dict[str, str] | None = None) -> str:
    """A pattern for the start of ``tag`` with all the given attribute values, in any order."""
    wanted = "".join(rf'(?=[^>]*?\s{name}=\\"{value}\\")' for name, value in (attributes or {}).items())
    return rf"<{tag}\b{wanted}[^>]*>"


def end_tag(tag: str) -> str:
    return rf"<\\/{tag}>"


def element(text: Column | str, tag: str, attributes: dict[str, str] | None = None, after: str = "",
            content: str = _ANY, until: str | None = None) -> Column:
    """The content of the first such element that follows ``after``; NULL without a whole one.

    It ends at the element's end tag, or at the pattern ``until``.
    """
    lead = after + _ANY if after else ""
    return first_match(text, f"{lead}{start_tag(tag, attributes)}({content}){until or end_tag(tag)}")


def elements(text: Column | str, tag: str, attributes: dict[str, str] | None = None) -> Column:
    """The contents of all such elements, in order."""
    return all_matches(text, f"{start_tag(tag, attributes)}({_ANY}){end_tag(tag)}")


def attribute(text: Column | str, tag: str, attributes: dict[str, str], name: str, after: str = "") -> Column:
    """The value of ``name`` in the first such tag that follows ``after``."""
    lead = after + _ANY if after else ""
    tag_start = start_tag(tag, attributes).removesuffix("[^>]*>")
    return first_match(text, rf'{lead}{tag_start}[^>]*?\s{name}=\\"({_ANY})\\"')


def after_first(text: Column, mark: str) -> Column:
    """What follows the first ``mark``; NULL without one."""
    return F.when(text.contains(mark), F.substring(text, F.instr(text, mark) + len(mark), F.length(text)))
