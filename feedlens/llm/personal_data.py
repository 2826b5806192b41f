"""Find personal data by expanding anchors.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, URL schemes and words
that announce an identifier. A small parser per anchor then expands to both sides, checks
the boundaries and validates the value (octets, digit counts, Luhn, IBAN check digits).
Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.texts import add_columns

#: All kinds, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "secret", "web")

FOUND = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)

_IDENTIFIER_CUES = {
    "iban": "iban",
    "account": "account", "acct": "account", "konto": "account", "cuenta": "account", "compte": "account",
    "token": "secret", "secret": "secret", "api_key": "secret", "apikey": "secret", "api-key": "secret", "api key": "secret",
    "password": "password", "passwort": "password", "passwd": "password",
}

#: Beginnings of access keys that name themselves, and what follows them.
_KEYS = {"AKIA": "[0-9A-Z]{16}", "ASIA": "[0-9A-Z]{16}", "ghp_": "[0-9A-Za-z]{36}", "xoxb-": "[0-9A-Za-z-]{20,}"}

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?))?[ :#=]{1,3}([0-9](?:[ -]?[0-9]){5,17})(?![A-Za-z0-9])")
_SECRET = re.compile(r"[ ]?[=:][ ]?[\"']?([A-Za-z0-9_+/-]{16,}={0,2})(?![A-Za-z0-9])")
#: Passwords may be short, so only those with a digit are told from other words.
_PASSWORD = re.compile(r"[ ]?[=:][ ]?[\"']?((?=[^\s\"'<>,;]*[0-9])[^\s\"'<>,;]{6,})")
_KEY = {beginning: re.compile(rest + "(?![0-9A-Za-z])") for beginning, rest in _KEYS.items()}
_WEB = re.compile(r"[^\s/?#\"'<>]+\.[^\s\"'<>]*[^\s\"'<>.,;:!?)\]]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban_checks(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for sign, parser in {"@": "email", "+": "phone", "://": "web", **dict.fromkeys("0123456789", "digits")}.items():
        anchors.add_word(sign, parser)
    for beginning in _KEYS:
        anchors.add_word(beginning, beginning)
    for cue, kind in _IDENTIFIER_CUES.items():
        for form in {cue, cue.upper(), cue.title()}:
            anchors.add_word(form, kind)
    anchors.make_automaton()
    return anchors


def _expand(text: str, anchors: ahocorasick.Automaton) -> Iterator[tuple[int, int, int]]:
    """Spans as (start, rank of the kind, end). ``free`` is where each kind's next match may start."""
    free = dict.fromkeys(KINDS, 0)
    for at, parser in anchors.iter(text):
        if parser == "digits":
            if at >= free["ip"]:
                match = _IP.match(text, at)
                free["ip"] = (match or _DIGITS.match(text, at)).end()
                if match and all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in match[0].split(".")):
                    yield at, 1, match.end()
            if at >= free["card"]:
                match = _CARD.match(text, at)
                free["card"] = match.end() if match else at + 1
                if match and match.end() - at >= 12:
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and _luhn(digits):
                        yield at, 2, match.end()
        elif parser == "email":
            domain = _DOMAIN.match(text, at + 1)
            start = at
            while domain and start > free["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if domain and start < at:
                free["email"] = domain.end()
                yield start, 0, domain.end()
        elif parser == "phone":
            match = _PHONE.match(text, at)
            if match and 9 <= sum(map(str.isdigit, match[0])) <= 15:
                yield at, 3, match.end()
        elif parser == "web":
            start = at - 2
            while start > free["web"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            match = _WEB.match(text, at + 1) if free["web"] <= start < at - 2 else None
            if match:
                free["web"] = match.end()
                yield start, 7, match.end()
        elif parser in _KEY:
            start = at + 1 - len(parser)
            match = _KEY[parser].match(text, at + 1) if start >= free["secret"] and not text[start - 1 : start].isalnum() else None
            if match:
                free["secret"] = match.end()
                yield start, KINDS.index("secret"), match.end()
        else:
            kind = "secret" if parser == "password" else parser
            if at >= free[kind]:
                match = {"iban": _IBAN, "account": _ACCOUNT, "secret": _SECRET, "password": _PASSWORD}[parser].match(text, at + 1)
                if match and (parser != "iban" or _iban_checks(match[1])):
                    free[kind] = match.end(1)
                    yield match.start(1), KINDS.index(kind), match.end(1)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``personal_data``: spans (kind, start, end) by start, then kind as in ``KINDS``.

    Places count code points, end exclusive. Spans of one kind don't overlap; those of
    different kinds may. A null or empty text has none. A column of that name is replaced.
    """

    def start():
        anchors = _automaton()

        def compute(batch: pa.RecordBatch) -> list:
            found = (sorted(_expand(t, anchors)) if t else [] for t in batch.column("text").to_pylist())
            return [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found]]

        return compute

    return add_columns(documents, [T.StructField("personal_data", FOUND)], start)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind, like ``<email>``.

    Overlapping spans are replaced together, under the kind of the first. Texts without
    personal data, nulls included, stay as they are.
    """

    def start():
        anchors = _automaton()

        def masked(text: str | None) -> str | None:
            parts, end = [], 0
            for begin, kind, stop in sorted(_expand(text, anchors)) if text else ():
                if begin >= end:
                    parts += [text[end:begin], f"<{KINDS[kind]}>"]
                end = max(end, stop)
            return "".join([*parts, text[end:]]) if parts else text

        return lambda batch: [[masked(text.as_py()) for text in batch.column("text")]]

    return add_columns(documents, [T.StructField("text", T.StringType())], start).select(*documents.columns)
