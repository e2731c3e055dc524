"""Made-up lines with and without personal data, to fit the trees that judge looser formats.

All names, addresses and numbers are random.  The words around them are random
letters, except for those that people write before such data.
"""

from __future__ import annotations

import random

# Beginnings of words that stand before each kind in English, German, French and Spanish.
CONTEXT_WORDS = {
    "email": ["mail", "e-mail", "email", "courriel", "correo", "contact", "kontakt", "write", "schreib"],
    "ip": ["ip", "ipv6", "host", "server", "client", "login"],
    "card": ["card", "visa", "mastercard", "amex", "credit", "karte", "kredit", "carte", "tarjeta", "pay"],
    "phone": ["phone", "tel", "tél", "call", "mobile", "móvil", "cell", "fax", "handy", "anruf", "whatsapp", "appel", "llam"],
}
OTHER_WORDS = ["order", "invoice", "version", "page", "isbn", "ref", "article", "model", "serial", "year", "between", "pages",
               "rechnung", "bestell", "seite", "commande", "facture", "pedido", "factura", "página", "score", "time", "ratio"]


def labelled_lines(rng: random.Random, count: int) -> list[tuple[str, str | None, str]]:
    """Lines with one number or address each: the text, its kind (none if it isn't personal), and the value."""
    return [_line(rng) for _ in range(count)]


def _digits(rng: random.Random, count: int) -> str:
    return "".join(rng.choices("0123456789", k=count))


def _word(rng: random.Random) -> str:
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 10)))


def _words(rng: random.Random, most: int) -> str:
    return " ".join(_word(rng) for _ in range(rng.randint(0, most)))


def _card(rng: random.Random, valid: bool) -> str:
    """Digits in one row or in groups; the last one makes the checksum right, or just wrong."""
    digits = rng.choice("3456") + _digits(rng, rng.choice([12, 14, 14, 14]))
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    digits += str((-total + (0 if valid else rng.randint(1, 9))) % 10)
    sep = rng.choice(["", "", " ", "-"])
    return sep.join(digits[i:i + 4] for i in range(0, len(digits), 4))


def _phone(rng: random.Random) -> str:
    area, rest = _digits(rng, 3), _digits(rng, 7)
    sep = rng.choice(" -.")
    return rng.choice([f"({area}) {rest[:3]}-{rest[3:]}", f"{area}{sep}{rest[:3]}{sep}{rest[3:]}", f"0{area[:2]} {rest}",
                       f"0{area}/{rest}", f"0{area[0]} {sep.join(rest[i:i + 2] for i in (0, 2, 4))}"])


def _line(rng: random.Random) -> tuple[str, str | None, str]:
    kind = rng.choice(["email", "ip", "card", "phone"])
    personal = rng.random() < 0.5
    named = rng.random() < 0.6
    if kind == "email":
        name, host = f"{_word(rng)}{rng.choice(['', '.' + _word(rng), _digits(rng, 2)])}", _word(rng)
        value = rng.choice([f"{name} (at) {host} (dot) com", f"{name} [at] {host}.org", f"{name}(at){host}.net", f"{name} [at] {host} [dot] de",
                            f"{name}@{host}.example.com"])
        if not personal:
            value = rng.choice([f"{_digits(rng, 2)} @ {_digits(rng, 1)}.{_digits(rng, 2)}", f"{_word(rng)} @ {_digits(rng, 2)}.{_digits(rng, 2)}"])
    elif kind == "ip":
        groups = [f"{rng.randrange(65_536):x}" for _ in range(8)]
        value = rng.choice([":".join(groups), f"{groups[0]}:{groups[1]}:{groups[2]}::{groups[3]}", f"fe80::{':'.join(groups[:4])}"])
        if not personal:
            clock = [f"{rng.randrange(60):02d}" for _ in range(rng.randint(3, 4))]
            value = rng.choice([":".join(clock), ":".join(str(rng.randrange(1, 20)) for _ in range(rng.randint(3, 6))), "a::b", "c::d1"])
    elif kind == "card":
        value = _card(rng, personal)
    else:
        value, named = _phone(rng), True
        if not personal:
            dates = [f"{rng.randint(1900, 2100)}-{rng.randint(10, 12)}-{rng.randint(10, 31)}", f"{rng.randint(10, 31)}.{rng.randint(10, 12)}.{rng.randint(1900, 2100)}",
                     f"{rng.randint(1900, 2100)}-{rng.randint(1900, 2100)}", f"{_digits(rng, 3)} {_digits(rng, 3)}", f"{_digits(rng, 4)} {_digits(rng, 4)}"]
            value, named = rng.choice([*dates, value]), False
    before = _words(rng, 6)
    if named:
        before += " " + rng.choice(CONTEXT_WORDS[kind]) + rng.choice([": ", " ", ". ", " " + _word(rng) + " "])
    elif not personal and rng.random() < 0.5:
        before += f" {rng.choice(OTHER_WORDS)} "
    else:
        before += " "
    # A number beside the value, as in tables.
    if personal and rng.random() < 0.2:
        before += _digits(rng, rng.randint(1, 3)) + " "
    after = rng.choice(["", ".", ",", " ", " "]) + rng.choice(["", " " + _words(rng, 5), " " + _digits(rng, 6) if kind == "card" else ""])
    return before + value + after, kind if personal else None, value
