"""Personal data; all names, numbers and addresses here are made up for the tests."""

import random
import re

from orderlens.llm.personal_data import find_personal_data, span_text

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def spans(found):
    rows = found.select("doc_id", span_text(found.base).alias("base"), span_text(found.spans).alias("spans")).collect()
    return {r.doc_id: (r.base, r.spans) for r in rows}


def test_forms_equal_matching_one_at_a_time(documents):
    random.seed(6)
    parts = ["4111 1111 1111 1111", "+1 (555) 555-0100", "a.b@c-d.ex", "@", ".", "10.0.0.1", "300", "+", "-", " ", "é", "x", "5", "😀", "\n"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 9))) for _ in range(400)]
    got = spans(find_personal_data(documents(list(enumerate(texts)))))
    kinds = list(FORMS)
    for i, text in enumerate(texts):
        found = [(m.start(), kinds.index(k), m.end()) for k in kinds for m in re.finditer(FORMS[k], text) if valid(k, m[0])]
        assert got[i][0] == ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in sorted(found)), text


def test_words_in_front_of_known_numbers_reveal_others(documents):
    rows = [(i, f"Please call me on +1 555 555 01{i} or write, on page {i} of {i + 7}.") for i in range(10, 40)]
    rows += [(i, f"So ring them at 555-77{i} please") for i in range(50, 60)]
    rows += [
        (100, "You may call me on 555-7713."),
        # Known after the first round, these make "ring them at" a pattern in the second.
        *((i + 200, f"call me on 555-77{i}") for i in range(50, 59)),
        (101, "sold on 555 days, on page 5557713 and for 5557713"),
        (102, "call me on 12 or on 2021"),
    ]
    got = spans(find_personal_data(documents(rows)))
    assert got[100] == ("", "phone:19:27")
    assert got[59] == ("", "phone:16:24")
    assert got[101] == got[102] == ("", "")
    assert got[10][0] == got[10][1] == "phone:18:33"
