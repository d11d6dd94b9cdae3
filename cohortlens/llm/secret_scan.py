"""Secrets in texts, source code and configuration files.

Three fixed patterns find credentials by their form. On top, texts are read as source or
configuration: assignments and elements of XML give pairs of a name and a literal, names assigned
from other names take over their literals, and a literal is a secret if a name it ends up in says
so and the literal looks random enough, or like a passphrase. All patterns keep what they have
read, so the time grows with the length of a text and no faster.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Forms of credentials: pattern, the group whose length counts, and its least length.
FORMS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?"
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]++"), 0, 24),
}
LITERAL = "literal"
KINDS = [*FORMS, LITERAL]

# An unquoted literal ends at a closing tag, and at a brace that opens pairs of names and values.
BARE = (r"(?:[^\s\"',;(){}\[\]<]|<(?!/[\w.:-]+>)"
        r"|\{(?!\s*[\"']?[\w.-]+[\"']?\s*[:=][ \t]*[\w\"'$])(?:[^\s\"',;(){}\[\]]*\}{1,2})?)++")
# A key in PEM form, on one line or several, behind any opening of a text in quotes or YAML.
PEM = (r"(?:[|>][+-]?|[A-Za-z]?[\"']{1,3})?\s*+"
       r"(?P<pem>-----BEGIN [A-Z0-9 ]+-----(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]+-----)")

# A quoted literal, whose quotes may be escaped; a last backslash may also be part of it.
QUOTED = (r"\"(?P<double>(?:[^\"\\\n]|\\[^\n])++)\"|'(?P<single>(?:[^'\\\n]|\\[^\n])++)'"
          r"|\"(?P<double_raw>[^\"\n]++)\"|'(?P<single_raw>[^'\n]++)'")

# name = "literal", name: type = 'literal', "name" => "literal", name := other_name, name = literal
ASSIGNMENT = re.compile(
    r"(?<![\w.-])[\"']?(?P<name>[A-Za-z_][\w.-]*+)[\"']?[ \t]*+"
    r"(?::[ \t]*+&?[A-Za-z_][\w.]*+(?:\[[^\[\]\n]*+\])?[ \t]*+(?==[^=]))?"
    r"(?::=|=>|[=:])(?![=:/])[ \t]*+(?:" + QUOTED + "|" + PEM + "|(?P<bare>" + BARE + "))",
    re.ASCII)
# What joins a quoted literal to the one before it: + "more", . 'more', or "more" alone.
JOINED = re.compile(r"[ \t]*+(?:(?:\+|\.{1,2}|&)[ \t]*+(?:\n[ \t]*+)?|\\\n[ \t]*+)?(?:" + QUOTED + ")")
# <name>literal</name>, and name="name" value="literal" within a tag
ELEMENT = re.compile(
    r"<(?P<tag>[A-Za-z_][\w.:-]*+)(?:[ \t][^<>]*+)?>(?P<inner>[^<>]++)</(?P=tag)>"
    r"|\b(?:name|key|id)=\"(?P<key>[A-Za-z_][\w.:-]*+)\"[ \t]++value=\"(?P<value>[^\"\n]++)\"", re.ASCII)
NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")

# How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "secrets": 3,
    "credential": 3, "credentials": 3, "apikey": 3, "token": 2, "auth": 1, "private": 1,
    "access": 1, "api": 1, "signing": 1, "encryption": 1, "key": 1, "pass": 2,
}
LEAST_NAME_SCORE = 2
# A passphrase has several words under a name that asks for one. Sentences hold such words as these.
PHRASE_NAMES = {"passphrase", "password", "passwd", "pwd"}
PHRASE = re.compile(r"[A-Za-z0-9]{3,}(?:[ -][A-Za-z0-9]{3,}){3,}")
SENTENCE_WORDS = {"and", "are", "can", "cannot", "does", "enter", "for", "from", "has", "have", "here", "least",
                  "more", "must", "not", "please", "should", "than", "that", "the", "this", "was", "will", "with",
                  "you", "your"}
LEAST_BITS = 24.0     # of a literal: its length times the entropy of its characters
# ${NAME}, $NAME, %NAME%, %(name)s, {name}, {{ name }} and <name>, which stand for a value.
TEMPLATE = re.compile(r"\$?\{{1,2}\s*([A-Za-z_][\w.-]*)\s*\}{1,2}|\$([A-Za-z_][\w.]*)"
                      r"|%([A-Za-z_][\w.]*)%|%\(([A-Za-z_][\w.]*)\)s|<([A-Za-z_][\w. -]*)>", re.ASCII)
PLACEHOLDER = re.compile(r"(?i:example|changeme|your[_-]|^xxx|x{5}|none$|null$|true$|false$)")


def name_score(name: str) -> int:
    """How far the parts of a name, split at case and punctuation, speak of a secret."""
    return sum(SENSITIVE.get(part.lower(), 0) for part in set(NAME_PART.findall(name)))


def looks_secret(literal: str) -> bool:
    """Whether a literal is a PEM block, or mixes letters and digits and carries enough information."""
    if literal.lstrip().startswith("-----BEGIN "):
        return True
    if len(literal) < 8 or " " in literal or TEMPLATE.fullmatch(literal) or PLACEHOLDER.search(literal):
        return False
    if not (re.search(r"[0-9]", literal) and re.search(r"[A-Za-z]", literal)):
        return False
    counts = Counter(literal).values()
    return sum(n * math.log2(len(literal) / n) for n in counts) >= LEAST_BITS


def is_passphrase(name: str, literal: str) -> bool:
    """Whether a name asks for a passphrase and the literal is one, not a sentence about it."""
    parts = {part.lower() for part in NAME_PART.findall(name)}
    return bool(parts & PHRASE_NAMES and PHRASE.fullmatch(literal)
                and not set(literal.lower().split()) & SENTENCE_WORDS)


Spans = tuple[tuple[int, int], ...]      # of the parts that a literal is joined from


def assignments(text: str) -> Iterator[tuple[str, Spans, str | None]]:
    """Names with the spans of what they are given, and with the other name that it refers to, if any."""
    found = []
    for match in ASSIGNMENT.finditer(text):
        kind = match.lastgroup
        spans, literal = [match.span(kind)], match[kind]
        template = TEMPLATE.fullmatch(literal)
        source = template[template.lastindex] if template else literal if kind == "bare" else None
        more = JOINED.match(text, match.end()) if kind not in ("bare", "pem") else None
        while more:
            spans.append(more.span(more.lastgroup))
            more = JOINED.match(text, more.end())
        found.append((match.start(), match["name"], tuple(spans), source))
    if "</" in text or "value=" in text:
        for match in ELEMENT.finditer(text):
            name, kind = (match["tag"], "inner") if match["tag"] else (match["key"], "value")
            found.append((match.start(), name, (match.span(kind),), None))
    return ((name, spans, source) for _, name, spans, source in sorted(found, key=lambda one: one[0]))


def assigned_secrets(text: str, begun: dict[int, int]) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    Assignments count in the order of the text; a name stands for the last literal that it
    was given, and is referred to plainly or as in $NAME, ${NAME} or %NAME%. ``begun`` has start and
    end of values found by their form: a literal that goes on behind such a value is secret as a whole.
    """
    values: dict[str, Spans] = {}
    found: set[tuple[int, int]] = set()
    judged: dict[Spans, bool] = {}
    for name, own, source in assignments(text):
        spans = values.get(source, own)
        values[name] = spans
        (start, end), *_ = own
        if name_score(name) >= LEAST_NAME_SCORE:
            if spans not in judged:
                judged[spans] = looks_secret("".join(text[slice(*span)] for span in spans))
            if judged[spans] or is_passphrase(name, "".join(text[slice(*span)] for span in spans)):
                found.update(spans)
                continue
        if begun.get(start, end) < end and " " not in text[start:end]:
            found.add((start, end))
    return sorted(found)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets of a text by start, then kind; a null text has none."""
    if not text:
        return []
    spans, begun = [], {}
    for kind, (pattern, group, least) in FORMS.items():
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                spans.append((kind, *match.span()))
                if group:
                    begun[match.start(group)] = match.end(group)
    if "=" in text or ":" in text or "</" in text:
        spans += [(LITERAL, *span) for span in assigned_secrets(text, begun)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) per text: code points, end exclusive, ordered by start.

    Kinds are assign, access and hex for the fixed forms, literal for values found through
    the names they are assigned to. Null and empty texts give an empty array, and repeated rows
    each their own.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": kind, "start": start, "end": end}
                           for kind, start, end in find_secrets(text)] for text in texts],
                         dtype=object)

    return spans(text)


def masked(text: Column, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced; overlapping secrets become one mask.

    Null stays null, and texts without secrets stay as they are.
    """
    def replaced(text: str | None) -> str | None:
        kept, at = [], 0
        for _, start, end in find_secrets(text):
            if start >= at:
                kept += [text[at:start], mask]
            at = max(at, end)
        return "".join([*kept, text[at:]]) if kept else text

    return F.pandas_udf(lambda texts: texts.map(replaced, na_action="ignore"), "string")(text)
