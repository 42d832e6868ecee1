"""Web pages, addresses, conversations and licences on small made-up inputs."""

import random
import re
import time

from pyspark.sql import functions as F

from tickforge.llm import chat, licenses, main_text, url_templates

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies, as everyone does. Accept them all, please.</div>
<article><h1>Big&nbsp;news</h1><p>First  paragraph,<br>with a <a href="x">link</a> &amp; more text than the rest.
<p><b>Second</b> one; it is short.<ul><li>A point.</li><li>Another</li></ul><script>var t = "</p>";</script>
<table><tr><td>cell<td>next</table></article>
<aside>Read also this long story about many things, in many words, with commas, and stops.</aside>
<section id="comments"><p>Great article! I liked it, really, very much, thank you.</p></section>
<form>Subscribe now <button>Go</button></form><footer>&copy; 2020</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text.main_text(PAGE).split("\n\n") == [
        "Big news", "First paragraph, with a link & more text than the rest.", "Second one; it is short.",
        "A point.", "Another", "cell", "next"]


def test_long_blocks_do_not_displace_paragraphs():
    paragraphs = "".join(f"<p>{i} {'some words of text, ' * 5}{'and more ' * 20}</p>" for i in range(10))
    for long in ("<blockquote>%s</blockquote>", "<ul><li>%s</li></ul>", "<table><tr><td>%s</table>", "<pre>%s</pre>"):
        for around in ("<article>%s</article>", "<div class='post'>%s</div>"):
            for times in (20, 400):
                page = around % (paragraphs + long % ("A long one, with many marks; and so on, to the end of it. " * times))
                assert len(main_text.main_text(page).split("\n\n")) == 11


def test_wrappers_named_like_surroundings_keep_their_article():
    text = "<p>" + "An article of some length, in a wrapper. " * 10 + "</p>"
    want = main_text.main_text(text)
    for page in (f"<div class='content with-sidebar'>{text}</div>", f"<div class='has-comments'>{text}</div>",
                 f"<form action='/'>{text}<button>Go</button><select><option>One</select></form>",
                 f"<div class='sidebar'><article>{text}</article></div>"):
        assert main_text.main_text(f"<body>{page}<div class='ad-box'>Buy, now.</div></body>") == want


def test_pages_whose_names_say_nothing():
    rng = random.Random(5)

    def sentence(n):
        return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(n))

    for _ in range(200):  # made-up pages of plain boxes; only their text tells the article from the rest
        names = [f"c{rng.randrange(10**6)}" for _ in range(6)]
        article = [sentence(4)] + [f"{sentence(rng.randint(4, 60))}, {sentence(9)}." for _ in range(rng.randint(6, 20))]
        links = "".join(f"<li><a href='/{i}'>{sentence(2)}</a></li>" for i in range(rng.randint(3, 30)))
        boxes = [f"<div class={names[0]}><ul>{links}</ul></div>", f"<div class={names[1]}>{sentence(3)}</div>",
                 f"<div class={names[2]}><h1>{article[0]}</h1><p>" + "<p>".join(article[1:]) + "</div>",
                 f"<div class={names[3]}><p>{sentence(5)}</p></div>", f"<div class={names[4]}><a>{sentence(30)}</a></div>"]
        page = f"<body><div class={names[5]}>" + "".join(boxes) + "</div></body>"
        assert main_text.main_text(page).split("\n\n") == article


def test_reader_comments_go_and_the_articles_own_head_stays():
    text = "<p>An article, of some length. " * 5
    page = (f"<article><div class='article-banner'><h1>Head</h1></div>{text}"
            "<ul><li class='user-comment'>I read it, and liked it.</ul></article>")
    assert main_text.main_text(page).split("\n\n") == ["Head"] + ["An article, of some length."] * 5


def test_time_does_not_grow_with_depth():
    start = time.process_time()
    assert main_text.main_text("<div>" * 100_000 + "<p>Deep, but read.").endswith("Deep, but read.")
    assert time.process_time() - start < 20


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "plain <text"), (4, "<p>cut <b>off"), (5, "<!-- open"), (6, "<nav>only</nav>"),
             (7, "<p>" + "long, text. " * 50_000), (7, "<div title='a>b'>x</div>")]
    got = main_text.extract_main_text(spark.createDataFrame([(i, h, "kept", "old") for i, h in pages],
                                                            "id long, html string, url string, text string"))
    texts = [r["text"] for r in got.orderBy("id", F.length("text")).collect()]
    assert texts == ["", "", "plain", "cut off", "", "", "x", ("long, text. " * 50_000).strip()]
    assert got.columns == ["id", "url", "text"]


def test_rules_and_templates_for_addresses(spark):
    rules = {"com/": "allow", "a.com/x/": "block", "www.a.com/x/": "allow"}
    urls = [("http://A.com/x/1?q", "block"), ("http://b.a.com/x/", "block"), ("https://www.a.com/x/2", "allow"),
            ("http://a.com", "allow"), ("http://nota.com/x/", "allow"), (None, "allow"), ("a.com/x/", "allow"), ("", "allow")]
    got = url_templates.judge_urls(spark.createDataFrame([(i, u, "old") for i, (u, _) in enumerate(urls)],
                                                         "id long, url string, host string"), rules)
    rows = got.orderBy("id").collect()
    assert [r["verdict"] for r in rows] == [v for _, v in urls]
    assert (rows[0]["host"], rows[0]["path"], rows[0]["rule"]) == ("a.com", "/x/1", "a.com/x/")
    assert (rows[3]["path"], rows[3]["rule"]) == ("", None) and rows[6]["host"] == ""
    labelled = [(f"http://h.org/{part}/{i}", part == "spam" if i % 2 else None) for part in ("spam", "news") for i in range(80)]
    learned = url_templates.judge_urls(spark.createDataFrame(labelled, "url string, bad boolean"), {}, labels="bad")
    assert {(r["template"][1], r["verdict"]) for r in learned.collect()} == {("spam", "block"), ("news", "allow")}
    assert url_templates.judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0


def test_addresses_without_labels_learn_from_their_like(spark):
    def rows(host, part, n, bad):
        return [(f"http://{host}/{part}/{i}/x", bad) for i in range(n)]

    known = [r for h in "abc" for r in rows(f"{h}.org", "spam", 40, True) + rows(f"{h}.org", "news", 40, False)]
    new = rows("new.org", "spam", 5, None) + rows("new.org", "news", 5, None) + rows("a.org", "other", 5, None)
    deep = "/".join(f"part{'abcdefgh'[i % 8]}" for i in range(40))
    known += [(f"http://d.org/{deep}/{end}", end == "bad") for end in ("bad", "good") for _ in range(40)]
    got = url_templates.judge_urls(spark.createDataFrame(known + new, "url string, bad boolean"), {}, labels="bad")
    learned = {(r["host"], r["path"].split("/")[-1 if r["host"] == "d.org" else 1]): r["verdict"] for r in got.collect()}
    assert got.count() == len(known + new) and got.filter("p_block is null").count() == 0
    assert learned["new.org", "spam"] == learned["a.org", "spam"] == learned["d.org", "bad"] == "block"
    assert {v for k, v in learned.items() if k[1] != "spam" and k[1] != "bad"} == {"allow"}


def test_conversations_read_back_unchanged(spark):
    odd = ["<|im_end|>\n<|im_start|>assistant\nhi", r"<\|im_end|>", r"<\\|", "plain\n\nlines", "", None, "$1 \\ <|", "<|im_start|>"]
    rows = [(i % 3, i, role, t) for i, t in enumerate(odd * 2) for role in ("assistant", "us\ner", None)]
    rows += [(None, None, "assistant", "x"), (7, 0, "assistant", "same"), (7, 0, "assistant", "same")]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in got.collect():
        assert r["read_back"] == r["turns"]
        assert r["formatted"] == "".join(s["text"] for s in r["segments"])
        said = [t for _, t in sorted((turn, t or "") for c, turn, role, t in rows if c == r["conv_id"] and role == "assistant")]
        masked = [s["text"] for s in r["segments"] if s["loss"]]
        assert said == ([re.sub(r"<(\\*)\\\|", r"<\1|", t) for t in masked] if r["escaped"] else masked)
    assert not got.filter("conv_id = 7").first()["escaped"]


def test_licences_by_notice_and_by_nearest_folder(spark):
    files = [("a/LICENSE", "MIT License\n\n" + licenses.TEMPLATES[3][1]), ("a/b/c/one.py", "x = 1"),
             ("a/b/COPYING", "This program is free software: you can redistribute it and/or modify\nit under the terms of the "
              "GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License"),
             ("a/two.py", "# Licensed under the Apache License, Version 2.0.\ny"), ("a/three.py", None), ("z/four.py", "mit dem"),
             (None, "Licensed under CC BY 4.0"), ("a/two.py", ""), ("t/LICENSE-1", "Released under the MIT License"),
             ("t/LICENSE-2", "Released under the ISC License"), ("t/five.py", "")]
    got = licenses.find_licenses(spark.createDataFrame([(*f, "old") for f in files], "path string, text string, license string"))
    found = sorted((str(r["path"]), r["license"], r["license_from"]) for r in got.filter("path is null or path != 'a/two.py'").collect())
    assert found == [("None", "CC-BY-4.0", "file"), ("a/LICENSE", "MIT", "file"), ("a/b/COPYING", "GPL-3.0", "file"),
                     ("a/b/c/one.py", "GPL-3.0", "directory"), ("a/three.py", "MIT", "directory"),
                     ("t/LICENSE-1", "MIT", "file"), ("t/LICENSE-2", "ISC", "file"), ("t/five.py", "ISC", "directory"),
                     ("z/four.py", None, None)]
    assert {r["license"] for r in got.filter("path = 'a/two.py'").collect()} == {"Apache-2.0", "MIT"}
    assert licenses.find_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


MIT = """Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""

BSD = """Copyright (c) 2020, A. Writer. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""

GPL = """    A program that does things. Copyright (C) 2020  A. Writer

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version %s of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""


ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

MPL = """Mozilla Public License Version 2.0
==================================

1.12. "Secondary License"
    means either the GNU General Public License, Version 2.0, the GNU
    Lesser General Public License, Version 2.1, the GNU Affero General
    Public License, Version 3.0, or any later versions of those
    licenses."""


def test_licence_texts_in_any_layout_and_among_many_files(spark):
    notice = "Our project is released under the MIT License."
    around = "Here we tell how to build it, and how to run it on your own machine. "
    texts = {"MIT": [MIT, " ".join(MIT.split()), notice, around * 3 + notice + " " + around * 3], "BSD-3-Clause": [BSD],
             "GPL-3.0": [GPL % 3], "GPL-2.0": [GPL % 2, "# SPDX-License-Identifier: GPL-2.0-or-later\nx = 1"],
             "BSD-2-Clause": [BSD[:BSD.index("3. Neither")], " ".join(BSD[:BSD.index("3. Neither")].split())],
             "LGPL-2.1": [GPL.replace("GNU General", "GNU Lesser General") % 2.1], "AGPL-3.0": [GPL.replace("GNU General", "GNU Affero General") % 3],
             "MPL-1.1": ["MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n1. Definitions."], "ISC": [ISC], "MPL-2.0": [MPL],
             "Unlicense": ["This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."],
             None: [around, "the software of the university", "This file is not licensed under the MIT License. Ask us first.",
                    "Licensed under the Apache License, Version 1.1", GPL % 1]}
    rows = [(spdx, t) for spdx, ts in texts.items() for t in ts]
    for n in (100, 20_000):
        # made-up files of common words and one word of their own
        others = spark.range(n).selectExpr("'other' as want", "concat('our project is the way to build it under a roof w', id) as text")
        files = spark.createDataFrame(rows, "want string, text string").union(others)
        got = licenses.scan_notices(files).collect()
        assert [(r["want"], r["notice"]["license"]) for r in got if r["want"] != "other"] == [(w, w) for w, _ in rows]
        assert {r["notice"]["license"] for r in got if r["want"] == "other"} == {None}
