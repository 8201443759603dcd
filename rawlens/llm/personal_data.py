"""Find personal data: patterns propose spans, checksums confirm them, context words weigh them.

Each kind has a pattern, an optional validator (Luhn for payment cards, mod 97 for
bank accounts, part and digit limits for addresses and telephone numbers) and a
starting score. Words such as "call" or "account" shortly before or after a span
raise its score. A span counts when its score reaches the threshold. E-mail and
IP addresses, valid cards and international numbers start at or above it; bank
accounts, local telephone numbers and identity numbers may need their context.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Characters before and after a span in which context words count.
WINDOW = 60
CONTEXT_GAIN = 0.3
THRESHOLD = 0.8
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


#: How many characters an account number has in each country that issues them.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


def _account(text: str) -> bool:
    account = text.replace(" ", "")
    return ACCOUNT_LENGTHS.get(account[:2]) == len(account) and mod97(account)


def _address(text: str) -> bool:
    """Four parts up to 255 each, whatever zeros they start with."""
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


class Kind(NamedTuple):
    """What a kind looks like, when a span of that look is valid, and how it scores."""

    name: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern | None = None


def _near(words: str) -> re.Pattern:
    return re.compile(rf"(?i)\b(?:{words})\b")


CALL = _near("call|phone|tel|telephone|mobile|fax|contact|telefon|teléfono|téléphone")
#: In the order in which spans are listed. A digit run is only tried from its start, so long runs take linear time.
KINDS = (
    Kind("email", re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), lambda s: True, 0.9),
    Kind("ip", re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _address, 0.8),
    Kind("card", re.compile(r"[0-9](?:[ -]?[0-9])+"), _card, 0.9),
    Kind("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 8 <= len(_digits(s)) <= 15, 0.8),
    Kind("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"), _account, 0.8,
         _near("iban|account|bank|konto|cuenta|compte")),
    Kind("local_phone", re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"), lambda s: True, 0.6, CALL),
    Kind("ssn", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
         lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000", 0.6,
         _near("ssn|social security|taxpayer")),
    Kind("access_key", re.compile(r"(?<![A-Za-z0-9_-])(?:A[KS]IA[A-Z0-9]{16}|gh[opsru]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})"
                                  r"(?![A-Za-z0-9_-])|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"), lambda s: True, 0.9),
    Kind("secret", re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9]{20,}+"), lambda s: not s.isdigit() and not s.isalpha(), 0.6,
         _near("token|secret|password|passwd|credentials?|(?:api|access|auth)[ _-]?(?:key|token)")),
)


def _accounts(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    """Account numbers without the upper-case words and numbers that follow: the longest valid span that ends with a word."""
    at = 0
    while match := kind.pattern.search(text, at):
        start, end = match.span()
        while end > start and not kind.valid(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        at = max(end, start + 4)


def _spans(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost spans that don't overlap; an e-mail address is found from its ``@`` and extended to the left."""
    if kind.name == "iban":
        yield from _accounts(kind, text)
        return
    last = 0
    for match in kind.pattern.finditer(text):
        start, end = match.span()
        if kind.name == "email":
            sign = start
            while start > last and text[start - 1] in LOCAL_PART:
                start -= 1
            if start == sign:
                continue
        last = end
        yield start, end


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` by kind and start, in characters, end exclusive."""
    found, base = [], []
    for kind in KINDS:
        for start, end in _spans(kind, text or ""):
            if not kind.valid(text[start:end]):
                continue
            score = kind.score
            if kind.context and (kind.context.search(text, max(0, start - WINDOW), start) or kind.context.search(text, end, end + WINDOW)):
                score = min(1.0, score + CONTEXT_GAIN)
            covered = kind.context and any(s < end and start < e for s, e in base)
            if score >= THRESHOLD and not covered:
                found.append((kind.name, start, end, round(score, 2)))
                base.append((start, end))
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``spans``, an array of (kind, start, end, score), for every document.

    A NULL or empty text has no spans. Rows come back one by one, repeated or not.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e, "score": p} for k, s, e, p in find_spans(t)] for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "spans": spans})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int,score:double>>"
    return texts.mapInPandas(search, shape).withColumnRenamed("id", id_col)
