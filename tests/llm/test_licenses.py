from attrition.llm import licenses


def test_notices_are_found_whatever_their_punctuation(spark):
    # Texts made up for the test.
    texts = [
        "prose\nReleased under the MIT License.\nmore prose",
        "* LICENSED under the Apache-License; version 2.0 *",
        licenses.TEMPLATES["GPL-3.0"][2].replace(" the ", " the\n"),
        "the license of the under released work",
        None,
        "",
        "word " * 50_000 + "\nLicensed under CC BY-NC 4.0.",
        "This work is not about a license at all, version 3",
    ]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)] + [(0, texts[0], 0, "x")], "doc_id long, text string, size int, license string")
    found = sorted((r["doc_id"], r["passage"], r["license"]) for r in licenses.license_notices(docs).collect())
    assert found == [(0, 2, "MIT"), (0, 2, "MIT"), (1, 1, "Apache-2.0"), (2, 0, "GPL-3.0"), (6, 2, "CC-BY-NC-4.0")]


def test_wrapped_and_inline_notices_are_found(spark):
    # Texts made up for the test, around usual notices.
    mit = licenses.TEMPLATES["MIT"][3].split()
    wrapped = "\n".join(" ".join(mit[i : i + 12]) for i in range(0, len(mit), 12))
    gpl = licenses.TEMPLATES["GPL-3.0"][2].split()
    header = "\n".join("# " + " ".join(gpl[i : i + 11]) for i in range(0, len(gpl), 11))
    texts = [
        "MIT License\n\nCopyright (c) 2020 A. Writer\n\n" + wrapped + "\n\nThe above copyright notice shall be included in all copies.\n" + " ".join(f"file{i} has {i} rows" for i in range(60)),
        header + "\n" + "import os\n" + "\n".join(f"size{i} = os.stat(name{i})" for i in range(40)),
        "This tool sorts many files by their names. Released under the MIT License. It was written in a week for fun.",
        "A longer line about the license of the software, under which nobody may find a notice, " * 5,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["passage"], r["license"], round(r["dice"], 6)) for r in licenses.license_notices(docs).collect())
    assert found == [(0, 5, "MIT", 1.0), (1, 1, "GPL-3.0", 1.0), (2, 1, "MIT", 1.0)]


def test_notices_in_long_lines_are_found(spark):
    # Texts made up for the test.
    notice = "Released under the MIT License."
    texts = [notice + " " + "x" * 9_000, " ".join([notice] * 400), "\n".join([notice] * 400), notice + "\n" + "y" * 40_000, " ".join([notice] * 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in licenses.license_notices(docs).collect():
        found.setdefault((r["doc_id"], r["license"]), []).append(r["passage"])
    assert set(found) == {(i, "MIT") for i in range(len(texts))}
    assert found[0, "MIT"] == found[1, "MIT"] == [1] and set(range(1, 401)) <= set(found[2, "MIT"]) and 1 in found[3, "MIT"]


def test_coefficient_equals_brute_force(spark):
    rows = [t for texts in licenses.TEMPLATES.values() for t in texts]
    rows += [" ".join(t.split()[1:]) for t in rows] + [t + " and more" for t in rows]
    expected = set()
    for i, text in enumerate(rows):
        mine = set(licenses._template_pairs(text))
        for name, templates in licenses.TEMPLATES.items():
            theirs = [set(licenses._template_pairs(t)) for t in templates]
            best = max(2 * len(mine & t) / (len(mine) + len(t)) for t in theirs)
            if best < 0.8:  # then runs of as many words as a template count
                words = licenses._words(text)
                for t in templates:
                    size, theirs = len(licenses._words(t)), set(licenses._template_pairs(t))
                    for run in (set(zip(words[j : j + size], words[j + 1 : j + size])) for j in range(len(words))):
                        best = max(best, 2 * len({" ".join(p) for p in run} & theirs) / (len(run) + len(theirs)))
            if best >= 0.8:
                expected.add((i, name, round(best, 9)))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {(r["doc_id"], r["license"], round(r["dice"], 9)) for r in licenses.license_notices(docs).collect()} == expected
