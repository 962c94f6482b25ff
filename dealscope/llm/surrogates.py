"""Personal data and secrets replaced by keyed surrogates of the same type, format and script.

The same value gets the same surrogate wherever it occurs, so references stay intact, and different
values get different ones.  A surrogate depends only on the key and the value; where two values would
share one, or one would equal a real value of the corpus, the check over all distinct values has the
later one drawn again.  Only distinct values are shuffled, never texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.shared import stored, written

#: Forms of address that stand before a name, and small words inside names.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Sir", "Madam", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor",
          "Señora", "господин", "госпожа", "κύριος", "κυρία")
PARTICLES = ("van", "von", "der", "den", "de", "del", "della", "di", "da", "la", "le", "bin", "al")
#: Common given names by gender.  One of them before a capitalised word makes a full name.
GIVEN_NAMES = {
    "m": ("Adam", "Ahmed", "Alexander", "Andrea", "Andreas", "Andrew", "Anthony", "Antonio", "Carlos", "Charles", "Christopher",
          "Daniel", "David", "Edward", "Francisco", "François", "Friedrich", "George", "Hans", "Henry", "Ivan", "James", "Jean",
          "Johann", "John", "Jorge", "José", "Joseph", "Juan", "Klaus", "Luca", "Luis", "Manuel", "Matthew", "Michael",
          "Miguel", "Mohammed", "Nicolas", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Richard", "Robert", "Stefan",
          "Steven", "Thomas", "William", "Wolfgang", "Александр", "Алексей", "Андрей", "Дмитрий", "Иван", "Илья", "Михаил",
          "Никита", "Николай", "Сергей", "Γιάννης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος"),
    "f": ("Alice", "Ana", "Anna", "Barbara", "Carmen", "Catherine", "Charlotte", "Claire", "Elena", "Elizabeth", "Emily", "Emma",
          "Fatima", "Françoise", "Hannah", "Helen", "Ingrid", "Isabel", "Jane", "Jennifer", "Jessica", "Julia", "Karen", "Laura",
          "Linda", "Lucy", "Margaret", "Maria", "Marie", "Mary", "Michelle", "Monika", "Nancy", "Olivia", "Patricia", "Petra",
          "Rachel", "Rebecca", "Sabine", "Sarah", "Sophie", "Susan", "Ursula", "Анна", "Екатерина", "Елена", "Любовь", "Мария",
          "Наталья", "Ольга", "Татьяна", "Άννα", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία")}
#: Sounds of surrogate names by script: how a syllable begins, its vowel, and how it may end.
SOUNDS = {"latin": ("bdfghjklmnprstvwz", "aeiou", ("", "l", "n", "r")), "cyrillic": ("бвгдзклмнпрстф", "аеиоу", ("", "л", "н", "р")),
          "greek": ("βγδζθκλμνπρστφ", "αεηιο", ("", "λ", "ν", "ρ"))}
#: Endings of surrogate names by gender.
ENDINGS = {"latin": {"m": "o", "f": "a", "": "en"}, "cyrillic": {"m": "ан", "f": "ина", "": "ко"},
           "greek": {"m": "ος", "f": "α", "": "ου"}}

_GENDER = {name.lower(): gender for gender, names in GIVEN_NAMES.items() for name in names}
_NAME = r"(?:[OD]['’])?[^\W\d_]+(?:-[^\W\d_]+)*"
_NAMES, _NEXT_NAME = re.compile(_NAME), re.compile(f" ({_NAME})")
# Both begin with plain letters, which lets the search skip most of a text; what stands before is looked at later.
_TITLE = re.compile(rf"(?:{'|'.join(TITLES)})\.?(?= )")
_GIVEN = re.compile(rf"(?:{'|'.join(x for names in GIVEN_NAMES.values() for n in names for x in (n, n.upper()))})(?:-[^\W\d_]+)*(?= )")
_ORDINARY = re.compile(r"(?<![\w@./-])[^\W\d_]+(?![\w@/-]|\.\w)")  # not a part of an address
_AFTER_AT = re.compile(r"@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_BEFORE_AT = re.compile(r"[\w.%+-]+$")
_NUMBER = re.compile(r"(?<![\w.])[+(]?\d(?:[\d ().-]*\d)?(?!\w)")
_IP = re.compile(r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?!$)|$)){4}")
_CARD = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}")
_PHONE = re.compile(r"\+\d[\d ().-]{6,}|\(\d{2,5}\) ?\d[\d .-]{4,}|\d{3}([ .-])\d{3}\1\d{4}")
_TAX = re.compile(r"\d{3}-\d{2}-\d{4}")
_NUMERIC = (("ip", _IP), ("card", _CARD), ("tax", _TAX), ("phone", _PHONE))
_WORD = re.compile(r"\(?[^\s()]+\)?")
_LONGEST_PHONE = 15  # digits, and so also the most blocks that spaces and brackets cut a number into
_SECRET = re.compile(r"\b(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|sk-[\w-]{20,})\b")


def find(text: str) -> list[tuple[int, int, str, str]]:
    """start, end, type and value of every entity in order, without overlaps.

    Types are email, ip, card, phone with a country code if it has one, tax (3-2-4 digits), secret, and
    name with its script.  The value is the entity without case and layout.
    """
    found = [(m.start(), m.end(), "secret", m[0].lower()) for m in _SECRET.finditer(text)]
    for m in _AFTER_AT.finditer(text):
        if before := _BEFORE_AT.search(text, max(0, m.start() - 64), m.start()):
            found.append((before.start(), m.end(), "email", (before[0] + m[0]).lower()))
    for m in _NUMBER.finditer(text):
        if len(m[0]) > 6:
            found += ((m.start() + start, m.start() + end, kind, value) for start, end, kind, value in _numeric(m[0]))
    found += ((start, end, f"name {_script(text[start])}", text[start:end].lower()) for start, end in _names(text))
    found.sort(key=lambda x: (x[0], -x[1]))
    out: list[tuple[int, int, str, str]] = []
    for entity in found:
        if not out or entity[0] >= out[-1][1]:
            out.append(entity)
    return out


def _names(text: str) -> Iterator[tuple[int, int]]:
    """Where words of personal names stand.

    Names are the capitalised words right after a form of address, and a common given name with the
    capitalised word after it.  They count in the whole text then, but for those that the text also
    writes in lower case: these may be ordinary words elsewhere.
    """
    sure = {span for m in _TITLE.finditer(text) if _begins(text, m.start())
            for span in _capitalised(text, m.end(), 3)}
    full = []
    for m in _GIVEN.finditer(text):
        if _begins(text, m.start()):
            rest = _capitalised(text, m.end(), 3)
            family = next((n for n, (start, end) in enumerate(rest) if not _is_given(text[start:end])), len(rest) - 1)
            if rest:
                full.append([m.span(), *rest[:family + 1]])
    if not sure and not full:
        return
    lower = {text[start:end].lower() for spans in (sure, *full) for start, end in spans}
    ordinary = {m[0] for m in _ORDINARY.finditer(text) if m[0] in lower}
    for spans in full:
        if text[slice(*spans[-1])].lower() not in ordinary:
            sure.update(spans)
    known = {text[start:end].lower() for start, end in sure} - ordinary
    yield from sure
    yield from (m.span() for m in _NAMES.finditer(text) if m[0][0].isupper() and m[0].lower() in known)


def _begins(text: str, at: int) -> bool:
    return at == 0 or not (text[at - 1].isalnum() or text[at - 1] in "_-")


def _is_given(word: str) -> bool:
    return word.partition("-")[0].lower() in _GENDER


def _capitalised(text: str, at: int, most: int) -> list[tuple[int, int]]:
    """The first capitalised words from `at` on, up to any other word or mark; initials and particles are passed over."""
    found: list[tuple[int, int]] = []
    while len(found) < most and (m := _NEXT_NAME.match(text, at)):
        at = m.end()
        if len(m[1]) == 1 and m[1].isupper():
            at += text.startswith(".", at)
        elif m[1][0].isupper() and m[1] not in TITLES:
            found.append(m.span(1))
        elif m[1] not in PARTICLES:
            break
    return found


def _numeric(run: str) -> Iterator[tuple[int, int, str, str]]:
    """Entities in a run of numbers, where several may stand side by side; the longest come first."""
    words = [(m.start(), m.end()) for m in _WORD.finditer(run)]
    n = 0
    while n < len(words):
        most = _LONGEST_PHONE if run[words[n][0]] in "+(" else 4
        for last in range(min(n + most, len(words)), n, -1):
            start, end = words[n][0], words[last - 1][1]
            part = run[start:end].rstrip(".-)")
            kind = _number_kind(part)
            if not kind and part[0] == "(":  # the bracket may belong to the sentence
                start, part = start + 1, part[1:]
                kind = _number_kind(part)
            if kind == "card" and last == n + 4 < len(words) and _luhn(re.sub(r"\D", "", part)) % 10:
                later = run[words[n + 1][0]:words[n + 4][1]].rstrip(".-)")  # four digits may stand before a card
                if _CARD.fullmatch(later) and not _luhn(re.sub(r"\D", "", later)) % 10:
                    break
            if kind:
                yield start, start + len(part), kind, part if kind == "ip" else re.sub(r"\D", "", part)
                n = last - 1
                break
        n += 1


def _number_kind(part: str) -> str | None:
    """The type of a number that is an entity as a whole."""
    kind = next((k for k, p in _NUMERIC if p.fullmatch(part)), None)
    if kind != "phone":
        return kind
    if len(re.sub(r"\D", "", part)) > _LONGEST_PHONE:
        return None
    country = re.match(r"\+(\d{1,3})\b", part)
    return f"phone {country[1]}" if country else kind


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def _gender(name: str) -> str:
    """m, f or nothing, told by the name alone, so that a name has one surrogate in the whole corpus."""
    if gender := _GENDER.get(name.partition("-")[0]):
        return gender
    return "f" if name[-1] in "aаяαηά" else "m" if name[-1] in "ςбвгджзйклмнпрстфхцчшщ" else ""


def surrogate(key: bytes, kind: str, value: str, draw: int) -> str:
    """A value of the same type, decided by the key; `draw` counts how often it had to be drawn again."""
    numbers = _numbers(key, f"{kind}\0{value}\0{draw}")
    pick = lambda n: next(numbers) % n
    if kind.startswith("name"):
        script = kind[5:]
        sounds = SOUNDS[script] * (4 + min(draw, 9))
        return "".join(x[pick(len(x))] for x in sounds) + ENDINGS[script][_gender(value)]
    if kind == "ip":
        return ".".join(str(1 + pick(254)) for _ in range(4))
    letters = "abcdef" if kind == "secret" and re.fullmatch("[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz"
    # A country code and a top-level domain stay.
    start, end = len(kind[6:]) if kind.startswith("phone") else 0, value.rfind(".") if kind == "email" else len(value)
    out = value[:start] + "".join(str(pick(10)) if c.isdigit() else letters[pick(len(letters))] if c.isalpha() else c
                                  for c in value[start:end]) + value[end:]
    if kind == "card":  # the check digit is right if it was right before
        out = out[:-1] + str((int(out[-1]) - _luhn(out) + (_luhn(value) and 1 + pick(9))) % 10)
    return out


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10


def _numbers(key: bytes, seed: str) -> Iterator[int]:
    block = 0
    while True:
        digest = blake2b(f"{seed}\0{block}".encode("utf-8", "replace"), key=key[:64]).digest()
        yield from (int.from_bytes(digest[n:n + 4], "little") for n in range(0, 64, 4))
        block += 1


def _dressed(original: str, new: str, kind: str) -> str:
    """The surrogate in the layout and case of the text that it replaces."""
    if kind in ("card", "tax") or kind.startswith("phone"):
        digits = iter(new)
        return re.sub(r"\d", lambda _: next(digits), original)
    if kind.startswith("name"):
        return new.upper() if original.isupper() else new.capitalize()
    return "".join(n.upper() if o.isupper() else n for o, n in zip(original, new)) if len(original) == len(new) else new


def _entities(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({f"{kind}\0{value}" for _, _, kind, value in find(x)}) if x else [] for x in texts.to_pylist()],
                    pa.list_(pa.string()))


def redrawn_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """entity and draw of the values whose first surrogate another value has, or which is itself a real value."""
    def drawn(entities: pa.Array, draws: pa.Array) -> pa.Array:
        pairs = (x.split("\0") for x in entities.to_pylist())
        return pa.array([f"{kind}\0{surrogate(key, kind, value, n)}" for (kind, value), n in zip(pairs, draws.to_pylist())],
                        pa.string())

    draw = F.arrow_udf(drawn, "string")
    find_all = F.arrow_udf(_entities, "array<string>")
    state = stored(docs.select(F.explode(find_all(docs["text"].cast("string"))).alias("entity")).distinct()
                   .withColumn("draw", F.lit(0)))
    while True:
        taken = state.withColumn("new", draw("entity", "draw"))
        # Of the values that share a surrogate, the one drawn most often keeps it, so settled ones may move but end.
        shared = taken.groupBy("new").agg(F.count("*").alias("n"), F.min("entity").alias("keeps")).where("n > 1")
        real = taken.join(state.select(F.col("entity").alias("new")), "new", "left_semi").select("entity")
        again = stored(taken.join(shared, "new").where("entity != keeps").select("entity").union(real).distinct())
        if again.isEmpty():
            return state.where("draw > 0")
        state = stored(state.join(again.withColumn("more", F.lit(1)), "entity", "left")
                       .select("entity", (F.col("draw") + F.coalesce("more", F.lit(0))).alias("draw")))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Every document as struct `row`, with `clean` (its text with surrogates) and `n_replaced`.

    A null text stays null, and all other characters stay as they are.  Repeated rows get equal texts.
    Texts that hold values drawn again learn of them by a join, which Spark broadcasts while it is small.
    """
    secret = blake2b(key.encode()).digest()

    def replace(texts: pa.Array, again: pa.Array) -> pa.Array:
        clean, number = [], []
        for text, redrawn in zip(texts.to_pylist(), again.to_pylist()):
            draws = {x["entity"]: x["draw"] for x in redrawn or ()}
            parts, end = [], 0
            found = find(text) if text else []
            for start, stop, kind, value in found:
                new = surrogate(secret, kind, value, draws.get(f"{kind}\0{value}", 0))
                parts += [text[end:start], _dressed(text[start:stop], new, kind)]
                end = stop
            clean.append("".join(parts) + text[end:] if found else text)
            number.append(len(found))
        return pa.StructArray.from_arrays([pa.array(clean, pa.string()), pa.array(number, pa.int32())], ["clean", "n_replaced"])

    rows = docs.select(F.struct("*").alias("row"), docs["text"].cast("string").alias("text"))
    redrawn = redrawn_entities(docs, secret)
    if redrawn.isEmpty():
        rows = rows.withColumn("again", F.lit(None).cast("array<struct<entity:string,draw:int>>"))
    else:
        digest = F.sha2(F.col("text").cast("binary"), 256)
        held = rows.select(digest.alias("digest"), F.explode(F.arrow_udf(_entities, "array<string>")("text")).alias("entity"))
        again = written(held.join(redrawn, "entity").groupBy("digest").agg(F.collect_set(F.struct("entity", "draw")).alias("again")))
        rows = rows.withColumn("digest", digest).join(again, "digest", "left")
    put = F.arrow_udf(replace, "clean string, n_replaced int").asNondeterministic()
    return rows.select("row", put("text", "again").alias("new")).select("row", "new.clean", "new.n_replaced")
