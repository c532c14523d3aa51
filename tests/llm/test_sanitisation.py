"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

from kilnbook.llm import queries
from kilnbook.llm.identifiers import IdentifierType
from kilnbook.llm.sanitisation import SanitisationPolicy, with_sanitised_text
from tests.llm.prose import EDGE_CASE_TEXTS, generate_prose, read_dataset_columns


def luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(re.sub(r"\D", "", value)) <= 15,
    ),
}


def reference_pii_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_detected_identifiers_match_reference_regexes(spark, text_data, small_data):
    rng = random.Random(1)
    parts = [
        *"0..@+- (🙂_a",
        "25",
        "255",
        "256",
        "007",
        "1.2.3",
        "x@y.z",
        "4111111111111111",
        "+1 555 010",
        "0000000",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=25)) for _ in range(3000)),
        "a@b.c_d@e.f",
    ]
    rows = [
        *enumerate(texts),
        *read_dataset_columns(small_data, "documents", "doc_id", "text"),
        (None, "a@b.c"),
        (None, "a@b.c"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        spans = reference_pii_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PII_RULES
        ]
        expected[
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            *spans,
        ] += 1
    result_df = queries.personal_data(spark, text_data(documents=rows))
    kinds = tuple(REFERENCE_PII_RULES)
    assert (
        Counter(
            (*row[:6], *(s for s in row.spans.split(",") if s.startswith(kinds)))
            for row in result_df.collect()
        )
        == expected
    )
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_redacts_identifiers_in_edge_case_and_very_long_texts(documents):
    cases = {
        None: None,
        "": "",
        "🙂 a@b.c\ufeff 10.0.0.1": "🙂 [EMAIL]\ufeff [IP]",
        "me@10.0.0.1.example, +4111 1111 1111 1111": "[EMAIL], +[CARD]",
        "+1 555 010 1.2.3.4@x.y!": "[PHONE][EMAIL]!",
        "1" * 300_000: "1" * 300_000,
        "@" + "a" * 300_000: "@" + "a" * 300_000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
    }
    assert (
        dict(
            with_sanitised_text(documents(enumerate(cases)))
            .select("text", "sanitised")
            .collect()
        )
        == cases
    )


def test_generalises_or_removes_terms_that_disclose_an_entity(documents):
    clean = [f"{generate_prose(seed, 30)} write to the kiln" for seed in range(200)] + [
        "Quimby alone"
    ]
    pii_texts = [
        f"Kowalczyk: {generate_prose(seed, 40)} write to Quimby KOWALCZYK qk@mail.example"
        for seed in range(200, 208)
    ]
    duplicates = ["Zebulon is at 10.1.2.3"] * 10
    actual = (
        with_sanitised_text(documents(enumerate(clean + pii_texts + duplicates)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised for row in actual] == [
        *clean,
        *(
            f"k*: {generate_prose(seed, 40)} write to [REMOVED] k* [EMAIL]"
            for seed in range(200, 208)
        ),
        *["Zebulon is at [IP]"] * 10,
    ]
    pii_row = actual[len(clean)]
    assert [
        (span.kind, pii_row.text[span.start : span.end]) for span in pii_row.spans
    ] == [
        ("generalised", "Kowalczyk"),
        ("removed", "Quimby"),
        ("generalised", "KOWALCZYK"),
        ("email", "qk@mail.example"),
    ]


def test_max_disclosure_is_a_fraction_of_entity_information_content(documents):
    # p(gout) = 10/100 and p(gout | colchicine) = 1/2, so the disclosure is log(5) / log(10) = 0.699.
    docs_df = documents(
        enumerate(
            [f"gout colchicine {n}" for n in range(10)]
            + ["colchicine"] * 10
            + ["other"] * 79
        )
    )
    for threshold, expected in (
        (0.69, "[ILLNESS] [REMOVED] 0"),
        (0.71, "[ILLNESS] colchicine 0"),
    ):
        policy = SanitisationPolicy(
            kinds=[IdentifierType("illness", r"\bgout\b")], max_disclosure=threshold
        )
        assert (
            with_sanitised_text(docs_df, policy).where("doc_id = 0").first().sanitised
            == expected
        )


def test_redacts_every_name_and_email_in_long_contact_lists(documents):
    contact_list = "".join(f"name{n} user{n}@mail.example\n" for n in range(10_000))
    texts = [contact_list + "." * variant for variant in range(5)] + ["nobody"] * 20
    actual = (
        with_sanitised_text(documents(enumerate(texts)))
        .orderBy("doc_id")
        .select("sanitised")
        .collect()
    )
    expected = ["n* [EMAIL]\n" * 10_000 + "." * variant for variant in range(5)] + [
        "nobody"
    ] * 20
    assert [row.sanitised for row in actual] == expected


def sanitised(documents, texts):
    return [
        row.sanitised
        for row in with_sanitised_text(documents(enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_redacts_names_regardless_of_distance_from_identifier(documents):
    clean = [f"{'and so on ' * 50} kiln quay {n}" for n in range(200)]
    distant_name = [
        f"Kowalczyk {'and so on ' * 50}{n} kowalczyk@mail.example" for n in range(6)
    ]
    email_only = [f"{n} kowalczyk@mail.example" for n in range(10, 20)]
    mixed_distance = [
        f"Quimby {'and so on ' * 50 * (n == 0)}{n} 10.1.2.3" for n in range(6)
    ]
    pii_texts = distant_name + email_only + mixed_distance
    redacted = [
        text.replace("kowalczyk@mail.example", "[EMAIL]").replace("10.1.2.3", "[IP]")
        for text in pii_texts
    ]
    expected = [
        text.replace("Kowalczyk", "k*").replace("Quimby", "q*") for text in redacted
    ]
    assert sanitised(documents, clean + pii_texts) == clean + expected


def test_redacts_names_in_two_to_four_documents_but_keeps_chance_cooccurrences(
    documents,
):
    clean = [f"write to the kiln quay zone {n}" for n in range(200)]
    doc_counts = {"Kowalczyk": 2, "Quimby": 3, "Zebulon": 4}
    cases = {
        f"{name} {n} write to p{count}@mail.example": f"{name[0].lower()}* {n} write to [EMAIL]"
        for name, count in doc_counts.items()
        for n in range(count)
    }
    chance_cooccurrences = [
        "heron write to one@mail.example",
        *(f"{'walrus ' * (n < 2)}{n} all@mail.example" for n in range(60)),
    ]
    cases |= {
        text: re.sub(r"\S+@\S+", "[EMAIL]", text) for text in chance_cooccurrences
    }
    assert sanitised(documents, [*clean, *cases]) == [*clean, *cases.values()]
