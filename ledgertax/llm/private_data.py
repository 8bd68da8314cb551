"""Surrogates for personal data and secrets.

Every detected entity gets a replacement of its own kind: an address becomes an
address, a card number keeps its issuer digit and check digit, a name keeps its
gender, script and capitals, a secret its length and alphabet.  Replacements come
from a keyed hash of the entity, so the same person or number reads alike in every
document, and nobody without the key can tell which original it stands for.  The hash
is of a normal form: capitals of addresses and the grouping of digits don't matter to
it, and are put back afterwards.

A name is known by what stands before it: a title, a field such as "Name:", or the
close of a letter.  Other mentions of it in the same text, with or without a title
and in any capitals, get the same surrogate.  A text may not tell whether a name is a
woman's, a man's or a surname, so this is settled once for the corpus, by the number
of texts that do tell.  A name that no cue gives away in its text stays.  Telephone numbers without a country
code are known by their grouping, or by a word such as "Tel." where the grouping
could be that of a plain number.

Two originals must not share a surrogate, and a surrogate must not be another
entity of the corpus.  Spark checks this over the distinct entities; the few that
clash are hashed again until all differ.  Only the documents that hold one of these,
or a name whose sort they can't tell, are told.  Texts are never shuffled unless those documents are too many to
broadcast.

Defined cases: a null text stays null and an empty one empty; texts without
entities come back unchanged; repeated rows give repeated results; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast

#: Titles by gender, in the languages of the corpora.
FEMALE_TITLES = "Mrs|Ms|Miss|Mme|Mlle|Madame|Mademoiselle|Frau|Sra|Srta|Señora|Señorita|Signora|Dra|Doctora|Profesora|Госпожа|г-жа"
MALE_TITLES = "Mr|Mister|Monsieur|Herr|Herrn|Sr|Señor|Signor|Sir|Господин|г-н"
OTHER_TITLES = "Dr|Prof|Professor|Professeur|Profesor|Doctor|Docteur|Doktor|Maître|Доктор|Профессор|д-р|проф"
CAPITAL = r"[^\W\d_a-zà-öø-ÿа-яё]"
NAME = rf"{CAPITAL}(?:[^\W\d_]+|['’]{CAPITAL}[^\W\d_]+)(?:[-'’](?!s\b)[^\W\d_]+)*"
#: Initials and particles, which stay as they are.
BEFORE_NAME = rf"(?:{CAPITAL}\. ?){{0,3}}(?:(?:van|von|vom|zu|der|den|de|del|della|di|da|du|la|le|los|las|el|al|bin|ben) ){{0,3}}"
FULL_NAME = rf"{BEFORE_NAME}{NAME}(?: {BEFORE_NAME}{NAME}){{0,3}}"
#: Capitalized words that are no names where they follow one or a cue.
NO_NAMES = frozenset(
    "a an and are as at but by for from has he her his if in is it not of on or our she that the their they this to was we were with you your all team "
    "der die das ein eine er sie es ich wir und oder aber ist war im am auf mit von zu für nicht le la les un une il elle je nous et ou mais est dans sur avec pour "
    "el los las una yo y o pero es en con por para и в на с он она мы но не "
    "string str text int integer number boolean bool none null true false any object optional unknown".split()
)

#: Kinds of entities with their patterns; the first group, if there is one, is the part replaced.
PATTERNS = {
    "email": r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]{0,62}[A-Za-z0-9_%+-])?@(?:[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?\.){1,8}[A-Za-z]{2,24}",
    "secret": r"(?i:(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key))[\"']?\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9+/_.~-]{8,512}=*)",
    "key": r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])|(?:gh[pousr]_|sk-|xox[abp]-|AIza)[0-9A-Za-z_-]{16,255}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "ip_6": r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=(?:[23][0-9A-Fa-f]|[Ff][C-Fc-f])[0-9A-Fa-f]{2}:)(?:[0-9A-Fa-f]{1,4}:){1,7}(?::[0-9A-Fa-f]{1,4}){0,6})(?![0-9A-Za-z]|:[0-9A-Fa-f:])",
    "card": r"[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?!\d)|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?!\d)",
    "social": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|\d{3}[.-]\d{3}[.-]\d{4}(?!\d)"
    r"|(?<!\d[.,])0[1-9](?P<gap>[ .-]?)\d{2}(?:(?P=gap)\d{2}){3}(?!\d)"  # 06 12 34 56 78
    r"|(?<!\d[.,])(?=(?:[ /()-]{0,3}\d){8,13}(?!\d))(?:\(0[1-9]\d{0,4}\)|0[1-9]\d{0,4}(?=[ /-]))[ /-]{0,3}\d{2,8}(?:[ -]\d{2,8}){0,4}(?!\d)"  # 030 1234567
    r"|(?<!\d[.,])0[1-9]\d{8,10}(?!\d)"
    r"|(?<!\d )[2-9]\d{2} \d{3} \d{4}(?! ?\d)"  # 555 123 4567
    r"|8 ?\(\d{3}\) ?\d{3}[ -]\d{2}[ -]\d{2}(?!\d)",
}
#: After one of these words, any grouping of digits is a telephone number.
PHONE_CUE = re.compile(r"(?<!\w)(?:tel|telephone|phone|téléphone|tél|telefon|telefono|teléfono|telf|tlf|tfno|fax|mobile|mobil|móvil|portable|handy|cell|whatsapp|тел|телефон)(?: ?(?:no|nr|number))?[.:]{0,2}\s{0,3}\Z", re.I)
CUED_PHONE = re.compile(r"\(?\d(?:[ ./()-]{0,2}\d){5,13}(?!\d)")
#: What must be near for any pattern but names to match: texts without it are passed over quickly.
DIGITS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
START = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z0-9._%+-]{1,64}@|[+(]?\d[\d ()./+-]{5}|[0-9A-Fa-f]{1,4}:(?:[0-9A-Fa-f]{1,4})?:|(?:AKIA|ASIA|gh[pousr]_|sk-|xox|AIza)|[A-Z]{2}\d\d|(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:])")
ALL_TITLES = f"{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES}".split("|")
#: Where a title may begin; a leading set of characters makes the search fast.
TITLE_START = re.compile(rf"[{''.join(sorted({t[0] for t in ALL_TITLES}))}](?:{'|'.join(sorted({t[1:] for t in ALL_TITLES}))})\b")
TITLED = re.compile(rf"(?<!\w)(?:(?:(?P<f>{FEMALE_TITLES})|(?P<m>{MALE_TITLES})|{OTHER_TITLES})\b\.? ?)+(?<=[ .])(?P<name>{FULL_NAME})")
#: Names also follow the words of a field and a colon, or the close of a letter and a comma or a new line.
NAME_START = re.compile(rf"[:,\n]\s{{0,4}}[\"']?(?={CAPITAL})")
FIELDS = ("signed by", *"name surname nom prénom nombre apellido apellidos vorname nachname имя фамилия signed gezeichnet signé firmado".split())
CLOSES = tuple("regards sincerely truly faithfully grüßen grüße cordialement atentamente saludos уважением".split())
FULL = re.compile(FULL_NAME)
NAME_PART = re.compile(rf"(?<![\w'’-]){NAME}")

#: Country codes of two digits; +1 and +7 have one, all others three.
TWO_DIGIT_COUNTRIES = frozenset("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())

LATIN = ("ba be bi da de di fa fe ga la le li lo ma me mi na ne ni no ra re ri ro sa se si ta te ti va ve vi".split(), {"f": "na ra lia sa".split(), "m": "no ro lio so".split(), "n": "ne re lie se".split(), "": "ler man son ter".split()})
CYRILLIC = ("ба бе ва ве да де за ка ла ле ли ма ме ми на не ни ра ре ри са се та те ти".split(), {"f": "на ра лия са".split(), "m": "рон дан лий сан".split(), "n": "не ре ли се".split(), "": "нин ров сев тин".split()})


class Draw:
    """Numbers from a keyed hash of an entity; ``attempt`` gives another series."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self.seed, self.block, self.pool, self.left = f"{kind}\0{attempt}\0{value}".encode("utf-8", "surrogatepass"), 0, 0, 0
        self.key = hashlib.sha256(key).digest()

    def below(self, n: int) -> int:
        if self.left < 32:
            self.pool = int.from_bytes(hashlib.blake2b(self.seed, key=self.key, salt=self.block.to_bytes(8, "little")).digest(), "little")
            self.block, self.left = self.block + 1, 512
        self.pool, out = divmod(self.pool, n)
        self.left -= n.bit_length()
        return out

    def of(self, choices):
        return choices[self.below(len(choices))]


def _same_format(value: str, draw: Draw) -> str:
    """Digits, hexadecimal letters, capitals and small letters each become one of their sort."""
    small = "abcdef" if re.fullmatch(r"[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz"
    return "".join(draw.of("0123456789") if c.isdigit() else draw.of(small) if "a" <= c <= "z" else draw.of("ABCDEFGHIJKLMNOPQRSTUVWXYZ") if "A" <= c <= "Z" else c for c in value)


def passes_luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def _card(value: str, draw: Draw) -> str:
    out = value[0] + _same_format(value[1:], draw)
    if passes_luhn(re.sub(r"\D", "", value)):
        out = next(out[:-1] + d for d in "0123456789" if passes_luhn(re.sub(r"\D", "", out[:-1] + d)))
    return out


def identity(kind: str, value: str) -> str:
    """The normal form of an entity, which its surrogate depends on."""
    if kind.startswith("name"):
        return value.casefold().capitalize()
    if kind in ("email", "ip_6"):
        return value.lower()
    if kind == "iban":
        return value.replace(" ", "")
    if kind in ("card", "phone"):
        return "+" * (value[0] == "+") + re.sub(r"\D", "", value)
    return value


def _kept_digits(number: str) -> int:
    """How many digits of a telephone number's normal form stay: those of the country, or of the national prefix."""
    if number[0] == "+":
        return 1 if number[1] in "17" else 2 if number[1:3] in TWO_DIGIT_COUNTRIES else 3
    return 2 if number[0] == "0" else 1 if len(number) == 10 and number[0] > "1" or len(number) == 11 and number[0] == "8" else 0


def _phone(value: str, draw: Draw) -> str:
    kept = _kept_digits(identity("phone", value))
    places = [i for i, c in enumerate(value) if c.isdigit()]
    begin = places[min(kept, len(places) - 1)]
    return value[:begin] + _same_format(value[begin:], draw)


def _with_capitals(small: str, value: str) -> str:
    return "".join(new.upper() if old.isupper() else new for new, old in zip(small, value, strict=True))


def _name(kind: str, value: str, draw: Draw, attempt: int) -> str:
    """An invented name; further attempts are longer, so that there are always enough."""
    syllables, ends = CYRILLIC if re.search("[а-яёА-ЯЁ]", value) else LATIN
    name = ("".join(draw.of(syllables) for _ in range(3 + attempt)) + draw.of(ends[kind.partition("_")[2]])).capitalize()
    return name.upper() if value.isupper() else name


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity; never the entity itself."""
    while True:
        draw = Draw(key, kind, identity(kind, value), attempt)
        if kind.startswith("name"):
            out = _name(kind, value, draw, attempt)
        elif kind == "email":
            local, domain = value.rsplit("@", 1)
            host, end = domain.rsplit(".", 1)
            new_host = _same_format(host.lower(), Draw(key, "domain", domain.lower(), 0))
            out = f"{_with_capitals(_same_format(local.lower(), draw), local)}{draw.below(10**6) if attempt else ''}@{_with_capitals(new_host, host)}.{end}"
        elif kind == "ip":
            out = ".".join(str(1 + draw.below(254)) for _ in range(4))
        elif kind == "ip_6":
            out = value[:2] + "".join(c if c == ":" else draw.of("0123456789abcdef") for c in value[2:])
            out = out if value == value.lower() else out.upper()
        elif kind == "card":
            out = _card(value, draw)
        elif kind in ("key", "iban"):
            fixed = re.match(r"AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-|AIza|[A-Z]{2}", value)[0]
            out = fixed + _same_format(value[len(fixed) :], draw)
        elif kind == "phone":
            out = _phone(value, draw)
        else:
            out = _same_format(value, draw)
        if out.casefold() != value.casefold():
            return out
        attempt += 1


def _cued_names(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and gender ("f", "m", "n" for unknown) of every full name that follows a cue; "" after a field or close."""
    at = 0
    for start in TITLE_START.finditer(text):
        if start.start() >= at and (m := TITLED.match(text, start.start())):
            at = m.end()
            yield *m.span("name"), "f" if m["f"] else "m" if m["m"] else "n"
    for start in NAME_START.finditer(text):
        before = text[max(0, start.start() - 24) : start.start()].rstrip(" \t,\"'").lower()
        cue = next((c for c in (FIELDS if start[0][0] == ":" else CLOSES) if before.endswith(c) and not before[: -len(c)][-1:].isalpha()), None)
        if cue and (m := FULL.match(text, start.end())) and NAME_PART.search(m[0])[0].casefold() not in NO_NAMES:
            yield *m.span(), ""


def _names(text: str) -> list[tuple[int, int, str]]:
    """The parts of all names that a cue gives away, and every other mention of them."""
    named, kinds = {}, {}
    for begin, end, gender in _cued_names(text):
        parts = []
        for part in NAME_PART.finditer(text, begin, end):
            if parts and part[0].casefold() in NO_NAMES:
                break
            parts.append(part.span())
        for b, e in parts:
            # "Mr. Brown" is a surname, but "Regards, Peter" may be either.
            kind = "name_" if (b, e) == parts[-1] and (gender or len(parts) > 1) else f"name_{gender or 'n'}"
            word = text[b:e].casefold()
            named[b, e] = word
            if kinds.get(word, "name_n") == "name_n":
                kinds[word] = kind
    if not named:
        return []
    spelled = {form for b, e in named if text[b:e].casefold() not in NO_NAMES for form in (text[b:e], text[b:e].upper())}
    if spelled:
        for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(spelled, key=len, reverse=True)))})(?!\w)", text, re.I):
            word = m[0].casefold()
            if m[0][0].isupper() and word in kinds and m.span() not in named:
                named[m.span()] = word
    return [(b, e, kinds[word]) for (b, e), word in named.items()]


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every entity, in order and without overlaps."""
    found, at = [], 0
    while start := START.search(text, at):
        begin = start.start()
        m = DIGITS.match(text, begin)
        if m is None and text[begin] in "(0123456789" and PHONE_CUE.search(text[max(0, begin - 24) : begin]) and (cued := CUED_PHONE.match(text, begin)):
            found.append((begin, cued.end(), "phone"))
            at = cued.end()
            continue
        if m is None:
            at = begin + 1
            continue
        inner = m.lastgroup == "secret" and m.group(m.re.groupindex["secret"] + 1)
        begin = m.end() - len(inner) if inner else m.start()
        found.append((begin, m.end(), m.lastgroup))
        at = m.end()
    end = 0
    out = []
    taken = [b for b, *_ in found]
    for b, e, kind in sorted(_names(text)):
        i = bisect_left(taken, e)  # the last entity that begins before the name ends
        if b >= end and (i == 0 or found[i - 1][1] <= b):
            out.append((b, e, kind))
            end = e
    return sorted(found + out) if out else found


def _entity_rows(found: list[tuple], *types: tuple[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*found) if found else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types, strict=True)], names=[name for name, _ in types])


def distinct_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct entity in the texts: its ``value`` in normal form, the ``kind`` found there, and the settled one, ``as_kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(entity for value in batch.column(0) if (text := value.as_py()) for entity in {(kind, identity(kind, text[b:e])) for b, e, kind in entities(text)})
            yield _entity_rows([(*entity, n) for entity, n in seen.items()], ("kind", pa.string()), ("value", pa.string()), ("texts", pa.int64()))

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "kind string, value string, texts long").groupBy("kind", "value").agg(F.sum("texts").alias("texts"))
    # A name has at most four kinds, so these groups are small.
    sort = F.when(F.col("kind").startswith("name"), "name").otherwise(F.col("kind"))
    told = F.struct(F.col("kind") != "name_n", "texts", "kind")
    settled = found.groupBy(sort.alias("sort"), "value").agg(F.max_by("kind", told).alias("as_kind"), F.collect_list("kind").alias("kinds"))
    return settled.select(F.explode("kinds").alias("kind"), "value", "as_kind")


def _drawn(found: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` with their ``surrogate``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [surrogate(key, *entity) for entity in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], names=["kind", "value", "attempt", "surrogate"])

    return found.select("kind", "value", "attempt").mapInArrow(run, "kind string, value string, attempt int, surrogate string")


def repeated_attempts(found: DataFrame, key: bytes) -> DataFrame:
    """``value``, ``kind`` and ``attempt`` of the entities whose first surrogate clashed.

    In every round the smallest entity of those that share a surrogate keeps it,
    unless it is an entity itself; the others try again.
    """
    found = found.checkpoint()
    real = found.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    current = _drawn(found.withColumn("attempt", F.lit(0)), key).checkpoint()
    while True:
        owners = current.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "value")).alias("owner"), F.count("*").alias("sharing"))
        clash = owners.join(real.distinct(), "surrogate", "left").where("sharing > 1 or real")
        again = current.join(clash, "surrogate").where(F.coalesce("real", F.lit(False)) | (F.col("owner") != F.struct("attempt", "kind", "value"))).select("kind", "value", (F.col("attempt") + 1).alias("attempt")).checkpoint()
        if again.isEmpty():
            return current.where("attempt > 0").select("kind", "value", "attempt")
        current = current.join(again, ["kind", "value"], "left_anti").select("kind", "value", "attempt", "surrogate").unionByName(_drawn(again, key)).checkpoint()


def corrections(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """The entities that a text alone would give another surrogate: ``kind`` and ``value`` as found there, ``as_kind`` and ``attempt`` to use."""
    found = distinct_entities(docs, text).checkpoint()
    repeated = repeated_attempts(found.select(F.col("as_kind").alias("kind"), "value").distinct(), key).withColumnRenamed("kind", "as_kind")
    out = found.join(repeated, ["as_kind", "value"], "left").select("kind", "value", "as_kind", F.coalesce("attempt", F.lit(0)).alias("attempt"))
    return out.where("attempt > 0 or kind != as_kind")


def _corrections_by_text(docs: DataFrame, text: str, corrected: DataFrame) -> DataFrame:
    """For every text (by digest) that holds an entity in ``corrected``: those entities and what to use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(digest, kind, identity(kind, text[b:e])) for digest, value in zip(batch.column(0).to_pylist(), batch.column(1)) if (text := value.as_py()) for b, e, kind in entities(text)}
            yield _entity_rows(list(rows), ("digest", pa.string()), ("kind", pa.string()), ("value", pa.string()))

    held = docs.select(F.sha2(F.col(text), 256).alias("digest"), F.col(text).alias("text")).mapInArrow(run, "digest string, kind string, value string").distinct()
    return held.join(corrected, ["kind", "value"]).groupBy("digest").agg(F.collect_list(F.struct("kind", "value", "as_kind", "attempt")).alias("corrections"))


def with_surrogates(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``row`` (the document's own columns), its text with surrogates, and how many entities were replaced by kind."""
    corrected = corrections(docs, key, text).checkpoint()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("row"), F.col(text).alias("text"))
    if corrected.isEmpty():
        rows = rows.withColumn("corrections", F.lit(None).cast("array<struct<kind: string, value: string, as_kind: string, attempt: int>>"))
    else:
        known = bounded_broadcast(_corrections_by_text(docs, text, corrected).checkpoint())
        rows = rows.join(known, F.sha2(F.col("text"), 256) == F.col("digest"), "left").select("row", "text", "corrections")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, told in zip(batch.column("text"), batch.column("corrections").to_pylist()):
                body = value.as_py()
                other = {(c["kind"], c["value"]): (c["as_kind"], c["attempt"]) for c in told or ()}
                parts, at, kinds = [], 0, {}
                for b, e, kind in entities(body or ""):
                    as_kind, attempt = other.get((kind, identity(kind, body[b:e])), (kind, 0))
                    parts += [body[at:b], surrogate(key, as_kind, body[b:e], attempt)]
                    at, label = e, kind.partition("_")[0]
                    kinds[label] = kinds.get(label, 0) + 1
                texts.append("".join([*parts, body[at:]]) if parts else body)
                counts.append(list(kinds.items()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.map_(pa.string(), pa.int32()))], names=["row", "text", "replaced"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, replaced map<string, int>")


def replace_private_data(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """The documents with their own columns, and surrogates in the text."""
    out = with_surrogates(docs, key, text)
    return out.select(*((F.col("text") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns))
