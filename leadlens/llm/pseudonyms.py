"""Format-preserving pseudonyms for personal data in texts.

Values are found by pattern and checked (card numbers by their check digit, account numbers
by their remainder, addresses and dates by their ranges). A keyed Feistel network then maps
each value to another valid one of the same format. The map is one-to-one and depends on the
key and the value alone, so equal values stay equal in all documents, on all executors, and
nobody without the key can tell which value stood there.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LOWER, UPPER, DIGITS, HEX = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "0123456789abcdef"


class Feistel:
    """Keyed permutations of the numbers below a bound."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, kind: str, step: int, half: int, size: int) -> int:
        text = f"{kind}/{step}/{half}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=size.bit_length() // 8 + 9).digest()) % size

    def permute(self, kind: str, value: int, a: int, b: int) -> int:
        """Map a number below a * b to another; each kind of value has its own permutation."""
        left, right = divmod(value, b)
        for step in range(ROUNDS):
            if step % 2:
                right = (right + self._round(kind, step, left, b)) % b
            else:
                left = (left + self._round(kind, step, right, a)) % a
        return left * b + right


def _mixed(feistel: Feistel, kind: str, digits: Sequence[int], sizes: Sequence[int]) -> list[int]:
    """Permute digits of given sizes as one number."""
    value, half = 0, len(sizes) // 2
    a = b = 1
    for k, (digit, size) in enumerate(zip(digits, sizes, strict=True)):
        value = value * size + digit
        a, b = (a * size, b) if k < half else (a, b * size)
    value, out = feistel.permute(kind, value, a, b), []
    for size in reversed(sizes):
        value, digit = divmod(value, size)
        out.append(digit)
    return out[::-1]


def _letters(feistel: Feistel, kind: str, text: str, alphabets: Sequence[str] = (LOWER, UPPER, DIGITS)) -> str:
    """Permute letters and digits within their alphabets; everything else stays."""
    places = [(k, alphabet) for k, c in enumerate(text) for alphabet in alphabets if c in alphabet]
    if not places:
        return text
    shape = "".join(next((str(n) for n, alphabet in enumerate(alphabets) if c in alphabet), c) for c in text)
    found = _mixed(feistel, f"{kind}/{shape}", [a.index(text[k]) for k, a in places], [len(a) for _, a in places])
    out = list(text)
    for (k, alphabet), digit in zip(places, found, strict=True):
        out[k] = alphabet[digit]
    return "".join(out)


def _fill(template: str, digits: str) -> str:
    """Put digits in the places of a template's digits."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in template)


def luhn_digit(digits: str) -> str:
    """The check digit that follows a card number's other digits."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _email(feistel: Feistel, match: re.Match) -> str:
    local, _, domain = match[0].rpartition("@")
    name, dot, top = domain.rpartition(".")
    return f"{_letters(feistel, 'email', local)}@{_letters(feistel, 'domain', name)}{dot}{top}"


def _card(feistel: Feistel, match: re.Match) -> str | None:
    digits = re.sub(r"\D", "", match[0])
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = "".join(map(str, _mixed(feistel, "card", [int(d) for d in digits[1:-1]], [10] * (len(digits) - 2))))
    return _fill(match[0], digits[0] + body + luhn_digit(digits[0] + body))


def _phone(feistel: Feistel, match: re.Match) -> str | None:
    number = match["abroad"] or match["home"]
    country, digits = re.sub(r"\D", "", match["country"] or "").removeprefix("00"), re.sub(r"\D", "", number)
    if match["bare"] and not PHONE_WORD.search(match.string, max(0, match.start() - 24), match.start()):
        return None
    if country in ("", "1") and len(digits) == 10 and digits[0] not in "01" and digits[3] not in "01":
        # area and exchange codes begin with 2 to 9
        sizes = [8, 10, 10, 8, 10, 10, 10, 10, 10, 10]
        lowest = [2, 0, 0, 2, 0, 0, 0, 0, 0, 0]
        found = _mixed(feistel, "phone", [int(d) - m for d, m in zip(digits, lowest, strict=True)], sizes)
        new = "".join(str(d + m) for d, m in zip(found, lowest, strict=True))
    elif match["local"] or match["bare"] or (country and 7 <= len(digits.removeprefix("0")) <= LONGEST.get(country, 12)):
        # the 0 dialled only inside a country doesn't count, so both ways to write a number agree;
        # what comes first tells the kind of number and stays
        kept = digits.startswith("0") + (4 if country == "1" else 1)
        rest = [int(d) for d in digits[kept:]]
        kind = f"phone/{digits[:kept].removeprefix('0')}"
        new = digits[:kept] + "".join(map(str, _mixed(feistel, kind, rest, [10] * len(rest))))
    else:
        return None
    return (match["country"] or "") + _fill(number, new)


def _address(feistel: Feistel, match: re.Match) -> str | None:
    parts = match[0].split(".")
    if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
        return None
    return ".".join(map(str, _mixed(feistel, "address", [int(p) for p in parts], [256] * 4)))


def _social(feistel: Feistel, match: re.Match) -> str | None:
    area, group, serial = (int(x) for x in match[0].split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    place = area - 1 - (area > 666)  # 898 areas are in use
    area, group, serial = _mixed(feistel, "social", [place, group - 1, serial - 1], [898, 99, 9999])
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _account(feistel: Feistel, match: re.Match) -> str | None:
    text = match[0].replace(" ", "")
    remainder = lambda x: int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97
    if not 15 <= len(text) <= 34 or remainder(text) != 1:
        return None
    body = _letters(feistel, "account", text[4:], (UPPER, DIGITS))
    new = f"{text[:2]}{98 - remainder(text[:2] + '00' + body):02}{body}"
    rest = iter(new)
    return "".join(c if c == " " else next(rest) for c in match[0])


FIRST_DAY, DAYS = dt.date(1900, 1, 1), 73_049  # to the end of 2099


def _date(feistel: Feistel, match: re.Match) -> str | None:
    """A date of birth: any valid day of the two centuries may stand for another."""
    text = match["date"]
    parts = [int(x) for x in re.split(r"[-/.]", text)]
    for style, order in (("%Y%m%d", (0, 1, 2)), ("%d%m%Y", (2, 1, 0)), ("%m%d%Y", (2, 0, 1))):
        try:
            day = (dt.date(*(parts[k] for k in order)) - FIRST_DAY).days
        except ValueError:
            continue
        if 0 <= day < DAYS:
            break
    else:
        return None
    value = feistel.permute("date", day, 271, 270)
    while value >= DAYS:  # the next number along the cycle that is a day
        value = feistel.permute("date", value, 271, 270)
    new = FIRST_DAY + dt.timedelta(days=value)
    return match["lead"] + _fill(text, f"{new:{style}}")


def _secret(feistel: Feistel, match: re.Match) -> str:
    value = match["value"]
    alphabets = (HEX,) if re.fullmatch(r"[0-9a-f]+", value) else (LOWER, UPPER, DIGITS)
    return match["name"] + _letters(feistel, "secret", value, alphabets)


def _key_id(feistel: Feistel, match: re.Match) -> str:
    return match[0][:4] + _letters(feistel, "key id", match[0][4:], (UPPER, DIGITS))


#: Calling codes; digits of a number after some of them, at most.
CALLING = r"(?>1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
LONGEST = {"1": 10, "33": 9, "34": 9, "49": 11}
#: Words before a number that has neither a gap nor a prefix.
PHONE_WORD = re.compile(r"\b(?:tel|tél|phone|call|fax|mobile?|móvil|handy|whatsapp|sms|telefon|teléfono|téléphone|portable|appele[rz]|llam[ae]r?)\b\W*(?:\w+\W+)?$", re.IGNORECASE)
GAP = r"[ \u00a0\u202f.-]"
#: Numbers as written inside France, Spain and Germany.
LOCAL = "|".join(
    [
        rf"(?<!0\d{GAP})0[1-9](?P<pairs>{GAP}?)\d\d(?:(?P=pairs)\d\d){{3}}(?!(?P=pairs)\d)",
        r"(?<!\d[ \u00a0\u202f])[6-9]\d\d(?P<threes>[ \u00a0\u202f-])\d{3}(?P=threes)\d{3}(?!\s?[€$£%])(?!(?P=threes)\d)",
        rf"[6-9]\d\d(?P<twos>{GAP})\d\d(?P=twos)\d\d(?P=twos)\d\d",
        rf"[89]\d(?P<mixed>{GAP})\d{{3}}(?P=mixed)\d\d(?P=mixed)\d\d",
        r"(?:\(0[1-9]\d{1,4}\)|0[1-9]\d{1,4})[ \u00a0\u202f/-]{1,3}(?:\d{5,8}(?:-\d{1,5})?|\d{2,4}(?:[ \u00a0\u202f-]\d{2,4}){1,3})",
        r"0[1-9]\d{8,10}",
    ]
)
#: Numbers as written in North America.
NORTH_AMERICA = r"\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}\.\d{3}\.\d{4}(?!\.\d)|\(?\d{2,4}\)?[ -]\d{3,4}[ -]?\d{3,4}"
PHONE = (
    rf"(?<![\w.+-])(?:(?P<country>(?:\+|00){CALLING}\)?[ \u00a0\u202f./-]?|1[ .-](?=\(?[2-9]\d\d\)?[ .-]?[2-9]\d\d[ .-]?\d{{4}}(?!\d)))"
    r"(?P<abroad>\(?\d(?:[ \u00a0\u202f./()-]{0,3}\d){6,13})"
    rf"|(?P<home>(?P<local>{LOCAL})(?![\w-])|(?P<bare>[2-9]\d{{8,9}})(?![\w-])|{NORTH_AMERICA}))(?![\w-])"
)

#: Kind of value, what it looks like, and how it is checked and mapped; earlier kinds go first.
KINDS: list[tuple[str, str, Callable[[Feistel, re.Match], str | None]]] = [
    ("email", r"[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    ("secret", r"(?P<name>\b(?:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?)(?P<value>[\w+/-]{6,})", _secret),
    ("key id", r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b", _key_id),
    ("account", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    ("card", r"(?<![\d.-])(?:\d{13,19}|\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{6}(?P=gap)\d{5}))(?!-?\d)", _card),
    ("social", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    ("date", r"(?P<lead>\b(?:born|birth|dob|geboren|né|née|nacid[oa])\b[^\d\n]{0,20})(?P<date>\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})\b", _date),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)", _address),
    ("phone", PHONE, _phone),
]
MATCHERS = [(name, re.compile(pattern, re.IGNORECASE if name in ("secret", "date") else 0), change) for name, pattern, change in KINDS]
LAST_GROUP = re.compile(r"(?<=\w)\W+\w+\W*$")
MAYBE = re.compile(r"[0-9@]|(?i:passw|pwd|secret|token|api.?key)")


def replace_values(text: str, feistel: Feistel) -> tuple[str, int]:
    """The text with its valid personal values replaced, and their number."""
    total = 0
    if not MAYBE.search(text):
        return text, 0
    taken: list[tuple[int, int, str]] = []
    for _, pattern, change in MATCHERS:
        at = 0
        while match := pattern.search(text, at):
            start, at = match.start(), match.start() + 1
            while match:
                a, b = match.span()
                if not any(a < end and first < b for first, end, _ in taken):
                    new = change(feistel, match)
                    if new is not None:
                        taken.append((a, b, new))
                        total, at = total + 1, b
                        break
                # what follows a value can look like its last group
                shorter = LAST_GROUP.search(text, a, b)
                match = shorter and pattern.match(text, start, shorter.start())
    parts, at = [], 0
    for a, b, new in sorted(taken):
        parts += [text[at:a], new]
        at = b
    return "".join([*parts, text[at:]]) if taken else text, total


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """All columns of the documents with personal values in `text` replaced, and `n_replaced`.

    The count replaces a column of that name.     A null text stays null. Network addresses may change their length, all else keeps it.
    """
    documents = documents.drop("n_replaced")
    names, place = [*documents.columns, "n_replaced"], documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feistel = Feistel(key)
        for batch in batches:
            found = [(None, 0) if x is None else replace_values(x, feistel) for x in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([text for text, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in found], pa.int64())], names)

    return documents.mapInArrow(run, documents.select("*", F.lit(0).cast("long").alias("n_replaced")).schema)
