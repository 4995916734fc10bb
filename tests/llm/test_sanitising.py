"""Test PII masking against reference regexes, and redaction of injected terms that disclose PII.

All names, addresses, card numbers and phone numbers here are synthetic.
"""

import re
from collections import Counter
from hashlib import sha256
from itertools import product
from math import log
from random import Random

from curbrate.llm.queries import personal_data
from curbrate.llm.sanitising import DisclosureRule, sanitise
from curbrate.llm.tables import read_table
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.measuring import count_shuffled_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NO_TERMS_RULE = DisclosureRule(min_texts=10**6)


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def reference_mask_pii(text: str) -> str:
    parts, cursor = [], 0
    for start, end, kind in plain_spans(text):
        parts += [text[cursor:start], f"[{kind.upper()}]"] * (start >= cursor)
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def reference_term_spans(
    texts: set[str], rule: DisclosureRule
) -> dict[str, list[tuple]]:
    """Return each text's term spans and removal flags by counting all entity-term pairs."""
    words = {text: list(re.finditer(r"[^\W_]+", text)) for text in texts}
    terms = {text: {word[0].lower() for word in words[text]} for text in texts}
    spans = {text: plain_spans(text) for text in texts}
    entities = {
        text: {text[start:end].lower() for start, end, _ in spans[text]}
        for text in texts
    }
    term_counts = Counter(term for text in texts for term in terms[text])
    entity_counts = Counter(entity for text in texts for entity in entities[text])
    pair_counts = Counter(
        pair for text in texts for pair in product(entities[text], terms[text])
    )
    max_disclosure = Counter()
    for (entity, term), pair_count in pair_counts.items():
        prior = entity_counts[entity] / len(texts)
        disclosure = log(pair_count / term_counts[term] / prior) / -log(prior)
        for text in texts if disclosure >= rule.generalise_at else ():
            if pair_count >= rule.min_texts_to_spread or entity in entities[text]:
                max_disclosure[text, term] = max(max_disclosure[text, term], disclosure)
    return {
        text: [
            (*word.span(), max_disclosure[text, word[0].lower()] >= rule.remove_at)
            for word in words[text]
            if max_disclosure[text, word[0].lower()]
            and not any(
                start <= word.start() < word.end() <= end
                for start, end, _ in spans[text]
            )
        ]
        for text in texts
    }


def sanitise_in_corpus(spark, texts: list[str], others: int = 50) -> list[str]:
    """Return `texts` sanitised alongside `others` filler texts, asserting the filler is unchanged."""
    filler_texts = [
        f"dear so ask age 42 card yours {'x' * (i + 1)}" for i in range(others)
    ]
    rows = collect_sorted_rows(
        sanitise(make_documents_df(spark, enumerate(texts + filler_texts))),
        "doc_id",
        "text",
    )
    sanitised_texts = [text for _, text in rows]
    assert sanitised_texts[len(texts) :] == filler_texts
    return sanitised_texts[: len(texts)]


def test_pii_detection_and_masking_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [*"@.+- ()\n_😀éa07", "a@b.c", "1.2.3.4", "255", "256", ".0001"]
    fragments += [
        "+1 (555) 010-0199",
        "4111 1111 1111 1111",
        "4111111111111112",
        "30569309025904",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    actual = (
        sanitise(make_documents_df(spark, enumerate(texts)), NO_TERMS_RULE)
        .orderBy("doc_id")
        .collect()
    )
    assert [[span[:3] for span in row.spans] for row in actual] == list(
        map(plain_spans, texts)
    )
    assert [row.text for row in actual] == [
        reference_mask_pii(text or "") for text in texts
    ]


def test_handles_very_long_tokens_and_many_identifiers(spark):
    texts = ["a" * 300_000 + " @", "1.1 " + "7" * 300_000, "x@y" + ".z" * 100_000]
    texts += ["a@b.c é " * 5000]
    expected = [*texts[:2], "[EMAIL]", "[EMAIL] é " * 5000]
    sanitised_df = sanitise(make_documents_df(spark, enumerate(texts)), NO_TERMS_RULE)
    assert collect_sorted_rows(sanitised_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_terms_are_removed_or_generalised_by_disclosure_score(spark):
    days = "monday tuesday wednesday thursday friday saturday".split()
    texts = [f"write to Quillon Fenwick at qf@mail.example on {day}" for day in days]
    texts += ["ask FENWICK"] + [
        f"write to us at home on {day} or ask" for day in days * 10
    ]
    texts += ["ask at 10.0.0.1 or lighthouse"] * 40 + ["ask lighthouse"]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    actual = [
        text
        for _, text in collect_sorted_rows(
            sanitise(make_documents_df(spark, rows)), "doc_id", "text"
        )
    ]
    # Quillon uniquely identifies the email. Fenwick also occurs without it, so is only generalised.
    assert actual[2:9] == [
        *(f"write to  [NAME] at [EMAIL] on {day}" for day in days),
        "ask [NAME]",
    ]
    assert actual[9:69] == texts[7:67]
    # Duplicate texts count only once towards the disclosure score.
    assert actual[:2] + actual[69:] == ["ask at [IP] or lighthouse"] * 42 + [
        "ask lighthouse"
    ]


def test_term_and_identifier_cooccur_at_any_distance(spark):
    def make_messages(name: str, address: str, gaps: list[int]) -> list[str]:
        return [f"dear {name}, {'so ' * gap}yours {address}" for gap in gaps]

    texts = make_messages("Quillon", "q@one.example", [500]) + make_messages(
        "Ysolde", "y@b.test", [1, 2, 30]
    )
    expected = make_messages("", "[EMAIL]", [500, 1, 2, 30])
    assert sanitise_in_corpus(spark, texts) == expected


def test_non_card_number_between_name_and_card_does_not_prevent_redaction(spark):
    texts = ["Jane Fenwick, age 42, card 4111 1111 1111 1111"]
    assert sanitise_in_corpus(spark, texts) == [" , age 42, card [CARD]"]


def test_placeholder_is_kept_when_term_overlaps_identifier(spark):
    texts = ["card no4111111111111111 so", "ask host10.0.0.1b so"]
    assert sanitise_in_corpus(spark, texts) == ["card [CARD] so", "ask [IP] so"]


def test_redacts_long_list_of_distinct_names_and_emails(spark):
    contact_list = " ".join(f"Name{i} box{i}@mail.example" for i in range(10_000))
    actual = (
        sanitise(make_documents_df(spark, enumerate([contact_list, "other"])))
        .orderBy("doc_id")
        .first()
    )
    assert actual.text.split() == ["[EMAIL]"] * 10_000
    assert [span.kind for span in actual.spans] == ["term", "email"] * 10_000


def test_duplicate_texts_without_identifier_count_once(spark):
    texts = [f"{'so ' * i}Fenwick qf@mail.example" for i in range(6)] + [
        "ask FENWICK"
    ] * 40
    expected = [f"{'so ' * i}[NAME] [EMAIL]" for i in range(6)] + ["ask [NAME]"] * 40
    assert sanitise_in_corpus(spark, texts) == expected


def test_repeated_signature_counts_in_each_distinct_text(spark):
    def make_signed_texts(name: str, address: str) -> list[str]:
        return [f"{'so ' * (10 + i)}yours {name} {address}" for i in range(5)] + [
            f"ask {name}"
        ]

    actual = sanitise_in_corpus(spark, make_signed_texts("Fenwick", "qf@mail.example"))
    assert actual == make_signed_texts("[NAME]", "[EMAIL]")


def test_disclosure_score_applies_when_term_mostly_occurs_without_identifier(spark):
    def make_mentions(with_email: str, name_only: str, pair_count: int) -> list[str]:
        return [
            f"{'so ' * i}{with_email if i < pair_count else name_only}"
            for i in range(2 * pair_count + 1)
        ]

    texts = make_mentions("Fenwick f@a.example", "Fenwick", 3) + make_mentions(
        "Ysolde y@b.test", "Ysolde", 1
    )
    # A single co-occurrence masks the term only in the text that contains the email.
    expected = make_mentions("[NAME] [EMAIL]", "[NAME]", 3) + make_mentions(
        "[NAME] [EMAIL]", "Ysolde", 1
    )
    assert sanitise_in_corpus(spark, texts, others=500) == expected


def assert_terms_match_reference(docs_df, rule: DisclosureRule) -> None:
    texts = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
    expected = reference_term_spans(set(texts.values()), rule)
    assert any(expected.values())
    for row in sanitise(docs_df, rule).collect():
        actual = [
            (*span[:2], not span.replacement)
            for span in row.spans
            if span.kind == "term"
        ]
        assert actual == expected[texts[row.doc_id]]


def test_terms_match_brute_force_reference(spark, sample_dir):
    assert_terms_match_reference(
        read_table(spark, sample_dir, "documents"), DisclosureRule()
    )


def test_terms_in_overlapping_contact_lists_match_brute_force_reference(spark):
    rng = Random(3)

    def make_contact_list(size: int) -> str:
        person_ids = rng.sample(range(40), size)
        names = [
            f"Name{i} rare{rng.randrange(300)}"
            for i in person_ids
            if rng.random() < 0.8
        ]
        return " ".join([*names, *(f"box{i}@mail.example" for i in person_ids)])

    texts = [make_contact_list(size) for size in (40, 25, 9, *[2] * 15, *[1] * 50)]
    texts += [f"ask Name{i}" for i in range(15)] + [f"other {i}" for i in range(150)]
    assert_terms_match_reference(
        make_documents_df(spark, enumerate(texts)), DisclosureRule()
    )


def test_contact_list_with_emails_repeated_elsewhere_avoids_cartesian_product(spark):
    entries = [f"Name{i} box{i}@mail.example" for i in range(10_000)]
    docs_df = make_documents_df(spark, enumerate([" ".join(entries), *entries]))
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark, lambda: actual.extend(collect_sorted_rows(sanitise(docs_df), "text"))
    )
    assert Counter(word for (text,) in actual for word in text.split()) == {
        "[EMAIL]": 20_000
    }
    assert shuffled_rows < 200 * len(entries)


def test_empty_input(spark):
    assert sanitise(make_documents_df(spark, [])).count() == 0


def test_personal_data_query_matches_reference(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    actual = personal_data(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = plain_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert re.findall(r"\b(?!term)[a-z]+:\d+:\d+", row.spans) == formatted_spans
        assert formatted_spans or not row.spans
