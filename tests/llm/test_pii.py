"""Test PII sanitisation. All addresses, numbers and names are synthetic."""

import ipaddress
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from liftledger.llm import disclosure
from liftledger.llm.expressions import sorted_contains
from liftledger.llm.generalisations import by_taxonomy
from liftledger.llm.pii import REDACTION_MARKER, sanitise
from liftledger.scaling import releasing_steps
from tests.llm.corpora import (
    assert_extras_pass_through,
    documents,
    make_df,
    edge_case_rows,
    random_words,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_values = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        14 <= len(luhn_values) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_values) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        if re.search("[@0-9]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def base_spans(row):
    return tuple(
        (span.kind, span.start, span.end) for span in row.spans if span.kind != "term"
    )


def test_pii_spans_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [
        "a@b.cc",
        "_x@",
        "1.2.3.4",
        "0255.",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    parts += ["😀", "é", " ", " ", ".", "-", "+", "7", "\n", "word"]
    rows = [(n, "".join(rng.choices(parts, k=n % 14))) for n in range(400)]
    rows += [
        (500, " 😀 ".join(str(ipaddress.ip_address(7919 * n)) for n in range(2000))),
        (501, "1 " * 40_000 + "a@b" + ".c" * 20_000),
        *[(None, "mail a@b.cc")] * 2,
        *edge_case_rows(),
    ]
    result = sanitise(documents(spark, rows)).collect()
    expected = Counter((doc_id, reference_pii_spans(text)) for doc_id, text in rows)
    assert Counter((row.doc_id, base_spans(row)) for row in result) == expected
    for row in result:
        assert (row.sanitised_text == row.text) == (not row.spans)
        masked_offsets = {i for span in row.spans for i in range(span.start, span.end)}
        unmasked_at_signs = sum(
            i not in masked_offsets
            for i, char in enumerate(row.text or "")
            if char == "@"
        )
        assert (row.sanitised_text or "").count("@") == unmasked_at_signs


def test_detects_standalone_minimum_length_numbers_with_separators(spark):
    # All numbers are synthetic.
    texts = {"ip": "0.0.0.0", "card": "-".join("0" * 14), "phone": "+0" + " (.-) 0" * 9}
    result = sanitise(
        documents(spark, enumerate([*texts.values(), "0.0.0.", "0" * 13]))
    )
    actual = {span.kind: row.text for row in result.collect() for span in row.spans}
    assert actual == texts


def test_disclosing_terms_are_generalised_or_redacted(spark):
    rows = [
        (n, "Ask the cardinal at " + " ".join(random_words(n, 10)))
        for n in range(10, 60)
    ]
    rows += [
        (1, "Ask Zyxwell, the cardiologist, at zw@example.org"),
        (
            2,
            "ZYXWELL the Cardiologist: ZW@example.org "
            + "far " * 80
            + "Zyxwell remote",
        ),
        (3, "A hermit at 192.0.2.1"),
    ]
    result = sanitise(documents(spark, rows))
    actual = {row.doc_id: row.sanitised_text for row in result.collect()}
    assert actual == {
        **dict(rows),
        1: "Ask [REDACTED], the car*, at [EMAIL]",
        2: "[REDACTED] the car*: [EMAIL] " + "far " * 80 + "[REDACTED] remote",
        3: "A hermit at [IP]",
    }
    assert_extras_pass_through(result, but=["spans"])


def test_max_disclosure_is_fraction_of_entity_information_content(spark):
    # The entity occurs in 2 of 64 documents, so it carries 5 bits. The terms disclose 4 and 3 bits.
    texts = (
        ["quartz velvet a@example.org"] * 2
        + ["quartz"] * 2
        + ["velvet"] * 6
        + ["other"] * 54
    )
    result = sanitise(documents(spark, enumerate(texts)), max_disclosure=0.79)
    assert (
        result.filter("doc_id = 0").first().sanitised_text
        == "[REDACTED] velvet [EMAIL]"
    )


def test_disclosure_uses_document_level_cooccurrence(spark):
    filler = "and so on " * 60
    cases = [
        *[(f"Zyxwell {filler}zw@example.org", f"[REDACTED] {filler}[EMAIL]")] * 3,
        *[("Quorra q@example.org", "[REDACTED] [EMAIL]")] * 4,
        *[(f"Quorra {filler}q@example.org", f"[REDACTED] {filler}[EMAIL]")] * 6,
        *[("v@example.org Velmont", "[EMAIL] [REDACTED]")] * 9,
        (f"v@example.org {filler}Velmont", f"[EMAIL] {filler}[REDACTED]"),
        *[("kiosk192.0.2.1", "[REDACTED][IP]")] * 2,
        (f"Hermit {filler}h@example.org", f"Hermit {filler}[EMAIL]"),
        ("Velmont alone", "Velmont alone"),
        *[(filler, filler)] * 100,
    ]
    rows = [(n, *case) for n, case in enumerate(cases)]
    rows += [(None, f"Twinby {filler}t@example.org", f"[REDACTED] {filler}[EMAIL]")] * 2
    result = sanitise(documents(spark, [row[:2] for row in rows]))
    assert Counter(
        result.select("doc_id", "text", "sanitised_text").collect()
    ) == Counter(rows)


def reference_term_spans(texts, max_disclosure):
    """Return each text's term spans, using co-occurrence counts of all (email, term) pairs."""
    email_re = re.compile(PII_RULES["email"][0])
    word_re = re.compile("[a-z0-9]+")

    def get_hierarchy(term):
        return [term, f"{term[:3]}*", f"{term[0]}*"]

    def extract_terms(text):
        return {form for term in word_re.findall(text) for form in get_hierarchy(term)}

    masked_texts = [
        email_re.sub(lambda match: " " * len(match[0]), text) for text in texts
    ]
    entity_sets = [{match[0] for match in email_re.finditer(text)} for text in texts]
    entity_counts = Counter(entity for entities in entity_sets for entity in entities)
    term_counts = Counter(term for text in texts for term in extract_terms(text))
    pair_counts = Counter(
        (e, t)
        for entities, text in zip(entity_sets, masked_texts)
        for e in entities
        for t in extract_terms(text)
    )

    def discloses(term, entity):
        inverse_freq = len(texts) / entity_counts[entity]
        if pair_counts[entity, term] < 2:
            return False
        return (
            math.log(
                inverse_freq * pair_counts[entity, term] / term_counts[term],
                inverse_freq,
            )
            >= max_disclosure
        )

    def find_spans(entities, text):
        for match in word_re.finditer(text):
            safe_forms = [
                form
                for form in get_hierarchy(match[0])
                if not any(discloses(form, e) for e in entities)
            ]
            if match[0] not in safe_forms:
                yield match.start(), match.end(), [*safe_forms, REDACTION_MARKER][0]

    return [
        list(find_spans(entities, text))
        for entities, text in zip(entity_sets, masked_texts)
    ]


def test_term_spans_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(disclosure, "TILE_ENTITIES", 2)
    rng = random.Random(3)
    names = [f"{rng.choice(['w1', 'wx', chr(97 + n % 20)])}{n}" for n in range(40)]

    def make_page(doc_id):
        person_ids = rng.sample(range(40), rng.choice([0, 0, 0, 1, 1, 6]))
        parts = [
            f"{names[n] * (rng.random() < 0.8)} z{n}@example.org" for n in person_ids
        ]
        return " ".join(
            parts + random_words(doc_id, 12, 30) + rng.sample(names, doc_id % 5 == 0)
        )

    texts = [make_page(doc_id) for doc_id in range(200)]
    rows = [*enumerate(texts), *enumerate(texts[:10])]
    expected = reference_term_spans([text for _, text in rows], 0.83)
    replacements = {replacement for spans in expected for *_, replacement in spans}
    assert {REDACTION_MARKER, "w*"} <= replacements and any(
        len(form) == 4 for form in replacements
    )
    result = sanitise(documents(spark, rows), max_disclosure=0.83).collect()
    assert len(result) == len(rows)
    for row in result:
        term_spans = [span[:1] + span[2:] for span in row.spans if span.kind == "term"]
        assert term_spans == expected[row.doc_id]


def test_large_contact_list_persists_no_cross_product_or_raw_text(spark):
    contacts = "\n".join(f"Name{n} staff{n}@example.org" for n in range(10_000))
    rows = [
        (1, contacts),
        (2, f"Mirror\n{contacts}"),
        *[(n, "no news") for n in range(3, 50)],
    ]
    with releasing_steps() as scope:
        sanitised = (
            sanitise(documents(spark, rows)).filter("doc_id = 1").first().sanitised_text
        )
        intermediates = [
            spark.read.parquet(f"{folder.path}/*").toArrow() for folder in scope.folders
        ]
    assert sanitised == "\n".join(["n* [EMAIL]"] * 10_000)
    assert 0 < sum(map(len, intermediates)) < 200_000
    assert not any(
        re.search("(?i)name[0-9]|staff", str(table.to_pydict()))
        for table in intermediates
    )


def test_class_pairs_of_skewed_document_are_split_into_tiles(spark):
    # Row 0 has every key. Each other row has one entity and one term, so all classes are distinct.
    occurrences = [(row, n) for n in range(1, 641) for row in (0, n)]
    counts_df = make_df(spark, occurrences, "row long, key long").withColumn(
        "n", lit(2)
    )
    entities = counts_df.toDF("row", "entity", "with_entity").withColumn(
        "copies", lit(1)
    )
    _, pairs = disclosure.build_class_pairs(
        entities, counts_df.toDF("row", "term", "with_term"), 1000, 0.9
    )
    tiles = pairs.filter("row = 0").groupBy("tile", input_file_name()).count().collect()
    assert sum(size for *_, size in tiles) == 640 * 640
    assert max(size for *_, size in tiles) < 2 * disclosure.TILE_ENTITIES * 640
    assert len({input_file for _, input_file, _ in tiles}) > 1


def test_taxonomy_generalises_to_nearest_safe_ancestor(spark):
    taxonomy = {
        "Oncologist": "doctor",
        "doctor": "worker",
        "baker": "worker",
        "oboist": "musician",
    }
    texts = ["oncologist oboist a@example.org"] * 2 + ["baker", "musician"] * 20
    result = sanitise(
        documents(spark, enumerate(texts)), generalise=by_taxonomy(taxonomy)
    )
    assert (
        result.filter("doc_id = 0").first().sanitised_text == "worker musician [EMAIL]"
    )
    with pytest.raises(ValueError, match="cycle"):
        by_taxonomy({"a": "b", "b": "A"})


def test_term_replacement_handles_edge_cases_without_explode(spark):
    sensitive = "Velmont v@example.org VELMONT"
    masked = "[REDACTED] [EMAIL] [REDACTED]"
    rows = [(1, sensitive, masked), (1, sensitive, masked), (None, sensitive, masked)]
    rows += [(1, "news n@example.org", "news [EMAIL]"), (2, None, None), (3, "", "")]
    rows += [(n, "no news", "no news") for n in range(4, 40)]
    result = sanitise(documents(spark, [row[:2] for row in rows]))
    assert Counter(
        result.select("doc_id", "text", "sanitised_text").collect()
    ) == Counter(rows)
    assert "Generate" not in result._jdf.queryExecution().executedPlan().toString()


def test_sorted_contains_is_exact_across_array_sizes(spark):
    cases = [
        ([*range(-size, size, 2)], n) for size in range(1, 35) for n in range(-36, 36)
    ]
    result = make_df(spark, cases, "values array<long>, wanted long").withColumn(
        "found", sorted_contains(col("values"), col("wanted"))
    )
    assert all(
        found == (target in values) for values, target, found in result.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert not sanitise(documents(spark, [])).collect()
