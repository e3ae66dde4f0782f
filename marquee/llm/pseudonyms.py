"""Format-preserving pseudonyms for personal data, by keyed Feistel permutations.

Card numbers, phone numbers, addresses of people and machines, dates and
secrets are recognised and checked, then permuted among the values of the same
format.  Equal values get equal pseudonyms in every document, so records stay
linked, while only the key's holder can turn them back.
"""

from __future__ import annotations

import calendar
import datetime
import functools
import hashlib
import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

#: What each kind of personal data looks like, in the order in which they are tried at a place.
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"AKIA[0-9A-Z]{16}|(?i:(?:password|passwd|secret|token|api[_-]?key)\s*[=:]\s*)[\"']?[\w+/.-]{6,}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?",
    "date": r"\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "social": r"\d{3}-\d\d-\d{4}",
    "card": r"\d(?:[ -]?\d){12,18}",
    "phone": r"\+\d(?:[ ()./-]{0,2}\d){7,14}|\(\d{3}\)[ -]?\d{3}-\d{4}|\d{3}[-.]\d{3}[-.]\d{4}",
}
PERSONAL = re.compile(r"(?<![\w.])(?:" + "|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()) + r")(?![\w@])")
EACH = {k: re.compile(rf"(?:{p})(?![\w@])") for k, p in PATTERNS.items()}
#: Card numbers in their usual groups, wherever they start.
CARD = re.compile(r"(?<![\w.])(?=(\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{4,5}|\d{13,19})(?![\w@]))")
#: Letters and digits of an IBAN by country.
IBAN_LENGTHS = {country: int(n) for n, countries in (x.split(":") for x in (
    "15:NO 16:BE 18:DK,FI,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HU,LB,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU 31:MT,SC 32:LC").split())
    for country in countries.split(",")}
HINT = re.compile(r"[\d@=:]|AKIA")


#: Symbols permuted together; each half of their number is narrower than a round's 256 bits.
STRETCH = 64


class Feistel:
    """A keyed permutation of the whole numbers below any bound."""

    def __init__(self, key: bytes):
        self.key = key

    def _f(self, k: int, x: int, bound: int, about: str) -> int:
        data = f"{k}|{x}|{about}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "big") % bound

    def permute(self, value: int, bound: int, about: str, back: bool = False) -> int:
        """The image of ``value``; ``about`` separates formats.  Images beyond ``bound`` are permuted on."""
        side = int(bound ** 0.5) + 1 if bound < 1 << 52 else 1 << ((bound.bit_length() + 1) // 2)
        while True:
            left, right = divmod(value, side)
            for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = (right - self._f(k, left, side, about)) % side, left
                else:
                    left, right = right, (left + self._f(k, right, side, about)) % side
            value = left * side + right
            if value < bound:
                return value


def check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _is_card(text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    return digits[-1] == check_digit(digits[:-1])


def _refill(form: str, symbols: str) -> str:
    """``form`` with its letters and digits replaced in order."""
    fresh = iter(symbols)
    return "".join(next(fresh) if c.isalnum() else c for c in form)


class Pseudonyms:
    """Replaces personal data in texts; with ``back``, restores what the same key replaced."""

    def __init__(self, key: bytes, back: bool = False):
        self.cipher, self.back = Feistel(key), back
        self.replace = functools.lru_cache(100_000)(self._replace)

    def _number(self, value: int, bound: int, about: str) -> int:
        return self.cipher.permute(value, bound, about, self.back)

    def _digits(self, digits: str, about: str) -> str:
        return str(self._number(int(digits), 10 ** len(digits), f"{about}{len(digits)}")).zfill(len(digits))

    def _symbols(self, text: str, about: str, hexadecimal: bool = True) -> str:
        """Permute letters and digits together, each within its class, keeping all else.

        Long texts of hexadecimal digits only are one class, unless that is ruled out.
        """
        classes = [next((c for c in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if x in c), "")
                   for x in text]
        if hexadecimal and set(text) <= set(string.hexdigits.lower()) and len(text) >= 16:
            classes = [string.hexdigits[:16]] * len(text)
        parts = range(0, len(text), STRETCH)
        return "".join(self._stretch(text[k:k + STRETCH], classes[k:k + STRETCH], f"{about}{k or ''}") for k in parts)

    def _stretch(self, text: str, classes: list[str], about: str) -> str:
        value, bound = 0, 1
        for x, c in zip(text, classes, strict=True):
            if c:
                value, bound = value * len(c) + c.index(x), bound * len(c)
        value, out = self._number(value, bound, f"{about}{''.join((c or x)[0] for x, c in zip(text, classes, strict=True))}"), []
        for x, c in zip(reversed(text), reversed(classes), strict=True):
            if c:
                value, k = divmod(value, len(c))
                x = c[k]
            out.append(x)
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        name, host = text.split("@")
        first, _, rest = host.partition(".")
        return f"{self._symbols(name, 'name')}@{self._symbols(first, 'host')}.{rest}"

    def secret(self, text: str) -> str:
        if text.startswith("AKIA"):
            return "AKIA" + self._symbols(text[4:], "key")
        label = re.match(r"\w+(?:-\w+)?\s*[=:]\s*[\"']?", text).group()
        return label + self._symbols(text[len(label):], "secret")

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        number = lambda s: int("".join(str(int(c, 36)) for c in s))
        if number(plain[4:] + plain[:4]) % 97 != 1:
            return None
        account = self._symbols(plain[4:], plain[:2], hexadecimal=False)
        return _refill(text, f"{plain[:2]}{98 - number(account + plain[:2] + '00') % 97:02d}{account}")

    def date(self, text: str) -> str | None:
        iso = text[4] == "-"
        year, month, day = map(int, text.split("-") if iso else reversed(re.split("[/.]", text)))
        swapped = not iso and month > 12  # month first
        month, day = (day, month) if swapped else (month, day)
        if not (1900 <= year < 2100 and 1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]):
            return None
        d = datetime.date.fromordinal(FIRST_DAY + self._number(datetime.date(year, month, day).toordinal() - FIRST_DAY,
                                                               DAYS, "date"))
        return d.isoformat() if iso else f"{d.day:02d}{text[2]}{d.month:02d}{text[5]}{d.year}"

    def ip(self, text: str) -> str | None:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255 or any(x != str(int(x)) for x in text.split(".")):
            return None
        value = self._number(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
        return ".".join(map(str, value.to_bytes(4, "big")))

    def social(self, text: str) -> str:
        return _refill(text, self._digits(text.replace("-", ""), "social"))

    def card(self, text: str) -> str | None:
        if not _is_card(text):
            return None
        digits = re.sub(r"\D", "", text)
        body = self._digits(digits[:-1], "card")
        return _refill(text, body + check_digit(body))

    def phone(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        keep = 1 if text[0] == "+" else 0  # the country code, or its first digit
        return _refill(text, digits[:keep] + self._digits(digits[keep:], "phone"))

    def _replace(self, kind: str, text: str) -> str | None:
        return getattr(self, kind)(text)

    def __call__(self, text: str | None) -> tuple[str | None, int]:
        """The text with pseudonyms, and how many values were replaced."""
        if not text or not HINT.search(text):
            return text, 0
        out, count, done, at, failed = [], 0, 0, 0, 0
        while match := PERSONAL.search(text, at):
            start = match.start()
            for kind, value in _candidates(text, start, start >= failed):
                if (fresh := self.replace(kind, value)) is not None:
                    out += text[done:start], fresh
                    count, done = count + 1, start + len(value)
                    break
            else:
                failed = max(failed, match.end())
            at = max(done, start + 1)
        return "".join(out) + text[done:], count


def _candidates(text: str, start: int, whole: bool) -> Iterator[tuple[str, str]]:
    """Kinds and values that may start at a place, the likeliest first.

    A match can run on into the next word or number, so card numbers and IBANs
    are also tried in their usual lengths.  ``whole`` allows card numbers in
    groups of any size.
    """
    for kind, pattern in EACH.items():
        if not (match := pattern.match(text, start)):
            continue
        value = match.group()
        if kind == "iban":
            ends = [k + 1 for k, c in enumerate(value) if c != " "]
            length = IBAN_LENGTHS.get(value[:2], len(ends))
            if length < len(ends) and value[ends[length - 1]] == " ":
                yield kind, value[:ends[length - 1]]
        if kind == "card":
            usual = [m for m in CARD.finditer(text, start, match.end() + 20) if m.start() < match.end()
                     and _is_card(m.group(1))]
            if usual:
                if usual[0].start() == start:
                    yield kind, usual[0].group(1)
                continue  # one that starts later has its turn there
            groups = re.split("[ -]", value)
            while sum(map(len, groups)) >= 13:
                if whole or min(map(len, groups)) >= 3:
                    yield kind, value[:sum(map(len, groups)) + len(groups) - 1]
                whole = False
                groups.pop()
            continue
        yield kind, value


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in its text column, and a column n_replaced (renamed if taken) added last.

    Null texts stay null; all other columns and repeated rows pass unchanged.
    Numbers that fail their check (Luhn, IBAN, calendar, octets) are ordinary text.
    Beside other numbers, a card number is recognised in groups of three digits or more.
    """
    count = "n_replaced"
    while count in docs.columns:
        count += "_"
    place = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = Pseudonyms(key)
        for b in batches:
            new = [worker(t) for t in b.column(place).to_pylist()]
            columns = [*b.columns, pa.array([n for _, n in new], pa.int32())]
            columns[place] = pa.array([t for t, _ in new], pa.string())
            yield pa.record_batch(columns, names=[*b.schema.names, count])

    return docs.mapInArrow(replace, docs.withColumn(count, F.lit(0)).schema)
