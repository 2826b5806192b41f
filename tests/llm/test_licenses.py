import random
import re

from pyspark.sql import Row

from feedlens.llm.licenses import BASE_PHRASES, SIGNATURES, scan_licenses

TEXTS = {
    0: "Text.\nLicensed under CC BY-NC 4.0.",
    1: "This work is licensed under the GNU General Public License, version 3.",
    2: "ALL RIGHTS RESERVED. cc-by cc by CC  BY! all rights, reserved",
    3: "Licensed under the Apache License, Version 2.0. (c) Copyright 2020",
    4: "écc by, cc byé accept by; all rights",
    5: "the GNU Lesser General Public License v2.1 and the GNU General Public License",
    6: "",
    7: None,
    8: "Keep cc by",  # the Kelvin sign is not a lower-case k
    9: "x " * 30_000 + "general public license",
    10: "\n",
}


def test_labels_and_suppression(documents_of):
    found = {r.doc_id: r for r in scan_licenses(documents_of(TEXTS.items())).collect()}
    labels = {i: [x.label for x in r.licenses] for i, r in found.items()}
    assert labels[0] == ["cc-by-nc-4.0"] and labels[1] == ["gpl-3.0"]
    assert labels[3] == ["apache-2.0", "copyright"]
    assert sorted(labels[5]) == ["gpl-any", "lgpl-2.1"]
    assert labels[6] == labels[7] == labels[4] == labels[10] == []


def test_basic_phrases_match_word_by_word(documents_of):
    for row in scan_licenses(documents_of(TEXTS.items())).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[row.doc_id] or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
        expected = [
            (label, i)
            for phrase, label in BASE_PHRASES
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert row.n_words == len(words)
        assert sorted((b.label, b.start) for b in row.base) == sorted(expected), row.doc_id


def test_every_signature_holds_its_keyword():
    for _, _, keyword, signature in SIGNATURES:
        assert re.search(rf"(?<![a-z0-9]){keyword}(?![a-z])", signature), signature


def test_no_python_on_the_executors(documents_of):
    plan = scan_licenses(documents_of(TEXTS.items()))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def examples(signature):
    """Texts that a signature matches, with every alternative and with and without each optional part."""
    if part := re.search(r"\(\?:([^()]*)\)(\?|\*|\{0,3\})?", signature):
        choices = [*part[1].split("|"), *([""] if part[2] else [])]
    elif part := re.search(r"([a-z ])\?", signature):
        choices = [part[1], ""]
    else:
        plain = signature.replace("[cs]", "s").replace("[0-9]{2}", "20").replace("[0-9]+", "1").replace(r"\S+", "x")
        return {plain}
    return set().union(*(examples(signature[: part.start()] + c + signature[part.end() :]) for c in choices))


def test_every_alternative_passes_its_gate():
    for _, _, keyword, signature in SIGNATURES:
        for text in examples(signature):
            assert re.fullmatch(signature, text), (signature, text)
            assert keyword in text.split(), (keyword, text)


def test_short_names_and_identifiers(documents_of):
    expected = {
        "Released as 0BSD.": "0bsd",
        "It may not be copied without permission": "no-reuse",
        "GNU Library General Public License version 2": "lgpl-2.0",
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
        "released under the GPL": "gpl-any",
        "under MPL-2.0": "mpl-2.0",
    }
    found = {r.text: [x.label for x in r.licenses] for r in scan_licenses(documents_of(enumerate(expected))).collect()}
    assert found == {text: [label] for text, label in expected.items()}


def test_many_statements_in_one_text(documents_of):
    def outranks(other, own):
        inside = other.start <= own.start and own.end <= other.end
        return inside and (other.priority, other.end - other.start) > (own.priority, own.end - own.start)

    parts = ["Apache License, Version 2.0", "GNU General Public License version 3", "cc by-nc 4.0", "all rights reserved", "plain words"]
    text = ". ".join(random.Random(3).choices(parts, k=700))
    (row,) = scan_licenses(documents_of([(1, text)])).collect()
    words = re.findall("[a-z0-9]+", text.lower())
    spaced, found = f" {' '.join(words)} ", []
    for label, priority, _, signature in SIGNATURES:
        for match in re.finditer(f" {signature}(?= )", spaced):
            start = spaced.count(" ", 0, match.start())
            found.append(Row(label=label, priority=priority, start=start, end=start + match[0].count(" ")))
    expected = [own for own in found if not any(outranks(other, own) for other in found)]
    assert len(expected) > 400
    assert sorted(row.licenses) == sorted(expected)
    assert [x.start for x in row.licenses] == sorted(x.start for x in expected)
