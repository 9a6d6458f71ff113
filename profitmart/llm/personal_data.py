"""Personal data in texts: e-mail and IP addresses, card, phone, bank account and identity numbers.

Four kinds have a fixed form that is always reported. A semi-Markov conditional
random field adds what these forms miss, such as a phone number that runs into
a card number, or an address written out in words. It scores whole candidate
spans, up to MAX_TOKENS tokens long, by features of the complete span (its
shape, digits and check sums, the word before it), and dynamic programming picks
the best cut of the text into spans and other tokens, boundaries and types at once.

The model is trained from sentences that :func:`labelled_sentence` invents.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
#: Sentences the model is fitted on.
TRAINING_SENTENCES = 1000
MAX_TOKENS = 9

LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits: where the run's start fails, so does the rest of it.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]+|\b(?:dot|DOT|Dot)\b")
TOKEN = re.compile(r"[(\[](?:at|dot)[)\]]|[^\s,;:()\[\]<>\"'|=.]+(?:\.+[^\s,;:()\[\]<>\"'|=.]+)*|\S")
#: Most digits of a number that has one of the forms below.
MOST_DIGITS = 15


def digits_of(text: str) -> str:
    return "".join(ch for ch in text if "0" <= ch <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_iban(text: str) -> bool:
    """Whether the check digits of a bank account number are right."""
    text = text.replace(" ", "")
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", text):
        return False
    return int("".join(str(int(ch, 36)) for ch in text[4:] + text[:4])) % 97 == 1


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every span of fixed form: by kind, then start. Kinds may overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        # The part before the sign reaches back over all its characters, but not into the last match.
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    spans.extend(("card", *m.span()) for m in CARD.finditer(text) if is_card(m[0]))
    spans.extend(("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15)
    return spans


SHAPE = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "9" * 10 + "a" * 26 + "A" * 26
)
FORMS = (
    ("email", re.compile(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+")),
    ("spelled", re.compile(r"[\w.%+-]+ (at|AT|\(at\)|\[at\]) [\w-]+( (dot|DOT|\(dot\)|\[dot\]) [\w-]+)+")),
    ("ip", re.compile(r"((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(\.(?=[0-9])|$)){4}")),
    ("ssn", re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")),
    ("local phone", re.compile(r"(\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}")),
    ("phone", re.compile(r"\+[0-9]{1,3}[ .-]?(\([0-9]{1,4}\)|[0-9]+)([ .-]?[0-9]+){1,5}")),
)


def form_of(span: str, digits: str) -> str:
    """The form that a complete span has, check digits included."""
    if len(digits) > 10 and is_iban(span):
        return "iban"
    if len(digits) >= 16 and not span.strip("0123456789 -"):
        return "card" if is_card(span) else "none"
    forms = FORMS if len(digits) <= MOST_DIGITS else FORMS[:2]  # addresses may hold any digits
    return next((name for name, form in forms if form.fullmatch(span)), "none")


def span_features(text: str, tokens: list[tuple[int, int]], i: int, j: int) -> list[str]:
    """Features of the candidate span from token i to before token j."""
    start, end = tokens[i][0], tokens[j - 1][1]
    span = text[start:end]
    digits = digits_of(span)
    before = text[tokens[i - 1][0] : tokens[i - 1][1]].lower() if i else ""
    form = form_of(span, digits)
    shape = re.sub(r"([aA])\1+", r"\1", span.translate(SHAPE))[:24]
    return [
        f"form {form}",
        f"form {form} digits {min(len(digits), 20)}",
        f"form {form} tokens {j - i}",
        f"shape {shape}",
        f"before {before if before.isalpha() and len(before) < 6 else before[-1:].translate(SHAPE)}",
    ]


@dataclass
class SpanModel:
    """Weights of a semi-Markov conditional random field. Label 0 is a token outside all spans."""

    index: dict[str, int]
    weights: np.ndarray  # one row for each feature, the first for unknown ones
    steps: np.ndarray  # from label to label

    def scores(self, features: list[list[str]]) -> np.ndarray:
        ids = [self.index.get(name, 0) for names in features for name in names]
        starts = np.cumsum([0, *(len(names) for names in features[:-1])])
        return np.add.reduceat(self.weights[ids], starts, axis=0)

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
        """The spans of the best segmentation, with their character positions."""
        cuts = candidates(len(tokens))
        scores = self.scores([span_features(text, tokens, i, j) for i, j in cuts])
        scores[[j - i > 1 for i, j in cuts], 0] = -np.inf
        n, labels = len(tokens), len(self.steps)
        total = np.full((n + 1, labels), -np.inf)
        total[0, 0] = 0
        entered = np.zeros((n, labels))
        came = np.zeros((n, labels), int)
        back = np.zeros((n + 1, labels), int)
        for (i, j), score in zip(cuts, scores):
            if j == i + 1:  # candidates come by start, the shortest first
                ways = total[i][:, None] + self.steps
                entered[i], came[i] = ways.max(axis=0), ways.argmax(axis=0)
            new = entered[i] + score
            better = new > total[j]
            total[j][better] = new[better]
            back[j][better] = i
        found, at, label = [], n, int(total[n].argmax())
        while at:
            i = int(back[at][label])
            if label:
                found.append((KINDS[label - 1], tokens[i][0], tokens[at - 1][1]))
            at, label = i, int(came[i][label])
        return found[::-1]


def candidates(n: int) -> list[tuple[int, int]]:
    """All segments of up to MAX_TOKENS of n tokens, by start, then length."""
    return [(i, j) for i in range(n) for j in range(i + 1, min(i + MAX_TOKENS, n) + 1)]


def labelled_sentence(draw: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """An invented sentence with its spans. None of its names, addresses or numbers belongs to anyone."""

    def number(n: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(n))

    def word() -> str:
        return "".join(draw.choice("abcdefghijklmnopqrstuvwxyzéüñ") for _ in range(draw.randint(1, 9)))

    def name() -> str:
        return "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(2, 9)))

    def card(right: bool) -> str:
        while luhn(digits := number(16)) != right:
            pass
        return draw.choice(["", "", " ", "-"]).join(digits[i : i + 4] for i in range(0, 16, 4))

    def iban() -> str:
        country, account = draw.choice(["DE", "GB", "FR", "ES"]), number(18)
        for check in range(2, 99):
            if is_iban(text := f"{country}{check:02d}{account}"):
                break
        return text if draw.random() < 0.5 else " ".join(text[i : i + 4] for i in range(0, len(text), 4))

    def domain(dot: str) -> str:
        return dot.join([name() + draw.choice(["", number(1)]), *([name()] if draw.random() < 0.5 else []), draw.choice(["com", "org", "net", "de"])])

    def phone() -> str:
        area, a, b = number(3), number(3), number(4)
        local = draw.choice([f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"{area}.{a}.{b}", f"({area}) {a}-{b}"])
        return draw.choice([f"+{draw.randint(1, 99)} {local}", f"+{draw.randint(1, 9)} {local}", local, f"+{number(11)}"])

    def email() -> str:
        user = name() + draw.choice(["", f".{number(2)}", f"_{name()}", f".{name()}"])
        at, dot = draw.choice([("@", ".")] * 3 + [(" at ", " dot "), (" (at) ", " (dot) "), (" [at] ", " [dot] ")])
        return user + at + domain(dot)

    def octets() -> str:
        return ".".join(str(draw.randint(0, 255)) for _ in range(4))

    def other() -> str:
        return draw.choice([
            lambda: card(False),
            lambda: number(draw.randint(1, 15)),
            lambda: number(draw.randint(16, 30)),
            lambda: f"{draw.randint(1, 9)}.{draw.randint(0, 9)}",
            lambda: f"{draw.randint(1, 9)}.{draw.randint(0, 99)}.{draw.randint(0, 99)}",
            lambda: f"{draw.randint(256, 999)}.{octets()[2:]}",
            lambda: f"{draw.randint(1900, 2099)}-{draw.randint(10, 12)}-{draw.randint(10, 31)}",
            lambda: f"{draw.randint(1900, 2099)}-{draw.randint(1900, 2099)}",
            lambda: f"{draw.randint(10, 23)}:{draw.randint(10, 59)}",
            lambda: f"{draw.randint(1, 999)},{number(3)}.{number(2)}",
            lambda: f"{name()}={number(2)}{name()}{number(4)}{name()}{number(3)}",
            lambda: f'{name()} = "{name()}{number(3)}{name()}{number(8)}"',
            lambda: name().upper() + number(2) + name().upper() + number(1),
            lambda: f"@{name()}",
            lambda: f"{name()} dot {name()}",
            lambda: f"{name()} at {name()}",
        ])()

    makers = {
        "email": email, "ip": octets, "card": lambda: card(True), "phone": phone, "iban": iban,
        "ssn": lambda: f"{number(3)}-{number(2)}-{number(4)}",
    }
    text, spans = "", []
    for _ in range(draw.randint(2, 7)):
        kind = draw.choice([*KINDS, *["other"] * 4, *["word"] * 8])
        part = makers[kind]() if kind in makers else other() if kind == "other" else word()
        if kind in makers:
            spans.append((kind, len(text), len(text) + len(part)))
        text += part + draw.choice([" ", " ", " ", " ", ", ", ". ", "\n"])
    return text, spans


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(values.max(axis=axis, keepdims=True), -1e300)
    return np.log(np.exp(values - top).sum(axis=axis)) + np.squeeze(top, axis)


@lru_cache(maxsize=2)
def train(sentences: int = TRAINING_SENTENCES, rounds: int = 3, seed: int = 7) -> SpanModel:
    """Fit the model by the likelihood of the labelled segmentations, with adaptive gradient steps."""
    draw = random.Random(seed)
    index: dict[str, int] = {}
    examples = []
    for _ in range(sentences):
        text, spans = labelled_sentence(draw)
        tokens = [m.span() for m in TOKEN.finditer(text)]
        first, after = {a: i for i, (a, _) in enumerate(tokens)}, {b: i + 1 for i, (_, b) in enumerate(tokens)}
        gold = {(first[a], after[b]): KINDS.index(kind) + 1 for kind, a, b in spans if a in first and b in after}
        inside = {k for i, j in gold for k in range(i, j)}
        gold |= {(k, k + 1): 0 for k in range(len(tokens)) if k not in inside}
        cuts = candidates(len(tokens))
        features = [[index.setdefault(f, len(index) + 1) for f in span_features(text, tokens, i, j)] for i, j in cuts]
        examples.append((len(tokens), cuts, features, gold))
    labels = len(KINDS) + 1
    model = SpanModel(index, np.zeros((len(index) + 1, labels)), np.zeros((labels, labels)))
    squares, step_squares = np.full_like(model.weights, 1e-6), np.full_like(model.steps, 1e-6)
    for _ in range(rounds):
        for n, cuts, features, gold in examples:
            flat = np.concatenate(features)
            sizes = [len(f) for f in features]
            scores = np.add.reduceat(model.weights[flat], np.cumsum([0, *sizes[:-1]]), axis=0)
            scores[[j - i > 1 for i, j in cuts], 0] = -np.inf
            starts, ends = np.array(cuts).T
            forward = np.full((n + 1, labels), -np.inf)
            forward[0, 0] = 0
            entered = np.empty((n, labels))
            for j in range(1, n + 1):
                entered[j - 1] = _log_sum(forward[j - 1][:, None] + model.steps, 0)
                into = ends == j
                forward[j] = _log_sum(entered[starts[into]] + scores[into], 0)
            backward, rest = np.zeros((n + 1, labels)), np.empty((n, labels))
            for i in range(n - 1, -1, -1):
                out = starts == i
                rest[i] = _log_sum(scores[out] + backward[ends[out]], 0)
                backward[i] = _log_sum(model.steps + rest[i], 1)
            total = _log_sum(forward[n], 0)
            wanted = -np.exp(entered[starts] + scores + backward[ends] - total)
            steps = -sum(np.exp(forward[i][:, None] + model.steps + rest[i] - total) for i in range(n))
            before = 0
            for k, cut in enumerate(cuts):
                if cut in gold:
                    wanted[k, gold[cut]] += 1
            for cut in sorted(gold):
                steps[before, gold[cut]] += 1
                before = gold[cut]
            change = np.zeros((len(flat), labels))
            change[:] = np.repeat(wanted, sizes, axis=0)
            own, which = np.unique(flat, return_inverse=True)
            gradient = np.zeros((len(own), labels))
            np.add.at(gradient, which, change)
            squares[own] += gradient**2
            model.weights[own] += 0.3 * gradient / np.sqrt(squares[own]) - 1e-4 * model.weights[own]
            step_squares += steps**2
            model.steps += 0.3 * steps / np.sqrt(step_squares)
    return model


def areas(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of whole tokens that hold every candidate span with a digit, an at sign or a spelled-out dot.

    Around each such token they take in as many others as a span can have.
    """
    triggers = (m.start() for m in TRIGGER.finditer(text))
    trigger = next(triggers, None)
    reach = MAX_TOKENS - 1
    area: list[tuple[int, int]] = []
    last = None  # where the last token with a trigger stands in the area
    for m in TOKEN.finditer(text):
        if trigger is None and last is None:
            return
        area.append(m.span())
        if trigger is not None and trigger < m.end():
            last = len(area) - 1
            while trigger is not None and trigger < m.end():
                trigger = next(triggers, None)
        elif last is None:
            del area[:-reach]
        elif len(area) - 1 - last > 2 * reach:
            yield area[: last + 1 + reach]
            area, last = area[-reach:], None
    if last is not None:
        yield area[: last + 1 + reach]


def model_spans(text: str, model: SpanModel) -> list[tuple[str, int, int]]:
    """What the model finds around digits, at signs and spelled-out dots; elsewhere nothing can be a span."""
    return [span for tokens in areas(text) for span in model.best(text, tokens)]


def all_spans(text: str, model: SpanModel) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The spans of fixed form, and those that the model adds where none of them lies."""
    base = base_spans(text)
    taken: list[list[int]] = []
    for start, end in sorted((a, b) for _, a, b in base):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], end)
        else:
            taken.append([start, end])
    starts = [a for a, _ in taken]
    added = []
    for kind, start, end in model_spans(text, model):
        k = bisect_right(starts, end - 1) - 1
        if k < 0 or taken[k][1] <= start:
            added.append((kind, start, end))
    return base, added


def find(text: Column, model: SpanModel) -> Column:
    """Array of spans: ``kind``, ``start``, ``end`` (code points, end exclusive) and whether the form is ``fixed``."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, fixed: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            base, added = all_spans(value.as_py() or "", model)
            rows = [(*span, True) for span in base] + [(*span, False) for span in added]
            rows.sort(key=lambda row: (KINDS.index(row[0]), row[1]))
            out.append([dict(zip(("kind", "start", "end", "fixed"), row)) for row in rows])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())])
        return pa.array(out, pa.list_(kind))

    return spans(text)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` to documents, sorted by kind (in the order of KINDS) and start.

    Null and empty texts have none. All rows and other columns stay; a column
    named ``spans`` is replaced.
    """
    return documents.withColumn("spans", find(F.col(text), train()))
