"""Personal numbers, dates and addresses replaced by others of the same form."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv4Address

import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.words import blocks

FIRST_DAY, DAYS = dt.date(1900, 1, 1), 73_049  # to the end of 2099
PATTERN = re.compile(
    r"""(?P<email>(?<![\w.+-])[\w+-][\w.+-]*(?=@[\w-]+\.[\w.-]*\w))
    |(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d))
    |(?P<date>(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w-]))
    |(?P<social>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    |(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w))
    |(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))""",
    re.VERBOSE,
)
CARD = re.compile(r"(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d)")  # as cards are printed
PHONE_DIGITS = {"1": 11, "7": 11, "33": 11, "34": 11, "44": 12, "45": 10, "47": 10, "48": 11, "61": 11, "91": 12}  # with the country code, where numbers have one length
KINDS = ("email", "phone", "date", "social", "ip", "card")


def permute(value: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid numbers below ``size``.

    Eight Feistel rounds permute the numbers of enough bits; one that is too
    large or not valid is permuted again until it fits.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    while True:
        left, right = value >> half, value & ((1 << half) - 1)
        for turn in range(8):
            digest = blake2b(f"{kind}:{size}:{turn}:{right}".encode(), key=key, digest_size=32).digest()
            left, right = right, left ^ (int.from_bytes(digest) & ((1 << half) - 1))
        value = left << half | right
        if value < size and valid(value):
            return value


def check_digit(digits: str) -> int:
    """The last digit that a card number needs after ``digits``."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), form)


def social_number(n: int) -> bool:
    area, group, serial = n // 1_000_000, n // 10_000 % 100, n % 10_000
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def pseudonym(kind: str, found: str, key: bytes) -> str | None:
    """Another value of the same kind and form; None if ``found`` isn't a valid one."""
    digits = re.sub(r"\D", "", found)
    if kind == "card":
        if int(digits[-1]) != check_digit(digits[:-1]):
            return None
        body = f"{permute(int(digits[1:-1]), 10 ** (len(digits) - 2), key, kind):0{len(digits) - 2}}"
        return refill(found, digits[0] + body + str(check_digit(digits[0] + body)))
    if kind == "phone":
        code = len(re.match(r"\+(\d+?)(?=[ .(-]|\d{7,}$)", found)[1]) if re.match(r"\+(\d+?)(?=[ .(-]|\d{7,}$)", found) else 1
        rest = len(digits) - code
        if not 7 <= len(digits) <= 15:
            return None
        return refill(found, digits[:code] + f"{permute(int(digits[code:]), 10**rest, key, kind):0{rest}}")
    if kind == "date":
        form = "%Y-%m-%d" if found[4] == "-" else f"%d{found[2]}%m{found[5]}%Y"
        try:
            day = (dt.datetime.strptime(found, form).date() - FIRST_DAY).days
        except ValueError:
            return None
        return (FIRST_DAY + dt.timedelta(permute(day, DAYS, key, kind))).strftime(form) if 0 <= day < DAYS else None
    if kind == "social":
        return refill(found, f"{permute(int(digits), 10**9, key, kind, social_number):09}") if social_number(int(digits)) else None
    if kind == "ip":
        try:
            return str(IPv4Address(permute(int(IPv4Address(found)), 1 << 32, key, kind)))
        except ValueError:
            return None
    return mailbox(found, key)


@lru_cache(4096)
def letters_like(c: str) -> str:
    """The letters among which ``c`` is replaced: a to z, or the lower-case letters near it in Unicode."""
    if "a" <= c <= "z":
        return "abcdefghijklmnopqrstuvwxyz"
    near = map(chr, range(ord(c) & ~127, (ord(c) | 127) + 1))
    return "".join(x for x in near if x.isalpha() and x.lower() == x and not x.isascii())


def mailbox(name: str, key: bytes) -> str:
    """The part of an address before the @, in lower case: letters and digits change, other characters stay."""
    name, number, size = name.lower(), 0, 1
    alphabets = ["0123456789" if c in "0123456789" else letters_like(c) if c.isalpha() else "" for c in name]
    for c, alphabet in zip(name, alphabets):
        if alphabet:
            number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    number, out = permute(number, size, key, "email") if size > 1 else 0, []
    for c, alphabet in zip(reversed(name), reversed(alphabets)):
        if alphabet:
            number, rest = divmod(number, len(alphabet))
            c = alphabet[rest]
        out.append(c)
    return "".join(reversed(out))


def ends(text: str, match: re.Match, loose: bool) -> Iterator[int]:
    """Where the value that begins at ``match`` may end, the likeliest first.

    A match may have run into a number behind the value.  A card number ends
    where its printed form does; if ``loose``, any grouping of digits will do.
    A phone number ends at its country's length, before another personal value,
    or else as late as its 15 digits allow.
    """
    if match.lastgroup == "card":
        if printed := CARD.match(text, match.start(), match.end()):
            yield printed.end()
        if loose:
            yield match.end()
    elif match.lastgroup == "phone":
        groups = [m.end() for m in re.finditer(r"\d+", match[0])]
        sizes = {match.start() + end: len(re.sub(r"\D", "", match[0][:end])) for end in groups}
        fits = [end for end, size in sizes.items() if 7 <= size <= 15]
        digits = re.sub(r"\D", "", match[0])
        whole = PHONE_DIGITS.get(digits[:1]) or PHONE_DIGITS.get(digits[:2])
        yield from (end for end in fits if sizes[end] == whole)
        yield from (end for end in fits if (behind := PATTERN.match(text, end + 1)) and behind.lastgroup in ("date", "social", "ip"))
        yield from reversed(fits)
    else:
        yield match.end()


def replace_values(text: str, known: Callable[[str, str], str | None]) -> tuple[str, Counter]:
    """``text`` with each value that ``known`` has a pseudonym for replaced, and how many of each kind."""
    out, done, copied, begin, refused = [], Counter(), 0, 0, 0
    while match := PATTERN.search(text, begin):
        kind, start = match.lastgroup, match.start()
        for end in ends(text, match, start >= refused):
            if (new := known(kind, text[start:end])) is not None:
                out += text[copied:start], new
                done[kind] += 1
                copied = begin = end
                break
        else:  # another value may begin inside
            begin, refused = start + 1, max(refused, match.end())
    return "".join([*out, text[copied:]]), done


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in whole texts by keyed pseudonyms of the same form.

    Card numbers (with a right check digit), phone numbers with a country code,
    social security numbers, IPv4 addresses, dates from 1900 to 2099 and the
    names in e-mail addresses are found and validated.  Each kind is permuted
    among its valid values by a Feistel network, so a value gets the same
    pseudonym in all documents, however it is spaced, and different values never
    meet.  Card, phone and social security numbers, addresses and dates stay
    valid; a card keeps its first digit, a phone number its country code.  Names
    in e-mail addresses are turned to lower case first.

    Returns doc_id, text and ``replaced`` (kind to number of values).  A null
    text stays null.  Rows are handled one by one; other columns are ignored.
    """
    secret = blake2b(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(100_000)(lambda kind, found: pseudonym(kind, found, secret))
        for block in blocks(batches, "text"):
            texts, counts = [], []
            for text in block["text"].to_pylist():
                new, done = replace_values(text, known) if text else (text, {})
                texts.append(new)
                counts.append(list(done.items()))
            yield pa.record_batch({"doc_id": block["doc_id"], "text": pa.array(texts, pa.string()), "replaced": pa.array(counts, pa.map_(pa.string(), pa.int64()))})

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, text string, replaced map<string, long>")
