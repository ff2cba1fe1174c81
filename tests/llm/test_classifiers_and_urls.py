"""Quality, licence and URL verdicts. Texts and links without a source are made up for the tests."""

import os
import tracemalloc

import numpy as np

from gridiron.llm import document_quality, licences, url_trust


def test_quality_agrees_with_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = document_quality.quality(docs.withColumn("score", docs.lang)).join(labels, "doc_id").collect()
    kept = {q: np.mean([r.accepted for r in rows if r.quality == q]) for q in (0, 1)}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_heuristics_are_weighed_by_accuracy():
    rng = np.random.default_rng(0)
    truth, right = rng.random(20_000) < 0.7, [0.95, 0.9, 0.85, 0.55]
    votes = np.stack([np.where(rng.random(20_000) < p, 1, -1) * np.where(truth, 1, -1) * (rng.random(20_000) < 0.8) for p in right], 1)
    patterns = {tuple(p): int(n) for p, n in zip(*(x.tolist() for x in np.unique(votes, axis=0, return_counts=True)))}
    labels, accuracy = document_quality.weak_labels(patterns)
    assert np.allclose(accuracy, right, atol=0.03)
    assert labels[0, -1, -1, 1] < 0.5 < labels[1, 0, 0, -1]


def test_scoring_holds_features_of_few_texts_at_a_time():
    texts = ["A short and clean text.", None, " "] * 3000
    tracemalloc.start()
    scores = document_quality._scores(texts, np.ones((document_quality.BUCKETS + 1, 2), np.float32))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.tolist() == [0.5, 0, 0] * 3000
    assert peak < 10_000_000  # all features at once take 18 MB


def test_odd_documents(spark):
    schema = "doc_id bigint, text string"
    rows = [(1, None), (2, ""), (3, "A short and clean text."), (4, "x " * 50_000), (None, "All rights reserved."), (None, "All rights reserved.")]
    df = spark.createDataFrame(rows, schema)
    got = document_quality.quality(df).collect()
    assert len(got) == 6 and not any(r.accepted for r in got if r.doc_id in (1, 2))
    assert [(r.doc_id, r.licence) for r in licences.licence_notices(df).collect()] == [(None, "proprietary")] * 2
    none = spark.createDataFrame([], schema)
    assert document_quality.quality(none).collect() == licences.licence_notices(none).collect() == []


def test_licences_in_the_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    got = {(r.doc_id, r.paragraph): r.licence for r in licences.licence_notices(docs).collect()}
    names = {"Apache License": "apache-2.0", "MIT License": "mit", "GNU General": "gpl", "CC BY-NC": "cc-by-nc", "All rights reserved": "proprietary"}
    want = {(r.doc_id, i): next(names[n] for n in names if n in line) for r in docs.collect() for i, line in enumerate(r.text.split("\n")) if any(n in line for n in names)}
    assert want and got == want
    for text, name in (("© 2020 X. Licensed under CC BY 4.0. Enjoy!", "cc-by"), ("You need a license to drive, version 2.", None), ("Copyright 2024 Foo (All rights reserved)", "proprietary")):
        found = licences.licence_notices(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
        assert [r.licence for r in found] == ([name] if name else [])


def test_wrapped_licence_headers(spark, data_root):
    mit = """The MIT License (MIT)

Copyright (c) 2020 Some One

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
    bsd = """# Copyright (c) 2020, Some One
# All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice, this"""
    gpl = """/* A small tool.
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    headers = spark.createDataFrame([(-1, mit), (-2, bsd), (-3, gpl)], "doc_id bigint, text string")
    got = {(r.doc_id, r.paragraph, r.licence) for r in licences.licence_notices(docs.union(headers)).collect() if r.doc_id < 0}
    assert got == {(-1, 4, "mit"), (-2, 1, "proprietary"), (-2, 3, "bsd"), (-3, 1, "gpl")}


def test_rules_and_links_judge_urls(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    pages = [
        (1, "HTTP://A.Example.ORG/es/1?x", ""), (2, "http://example.org/en/2#/es/", ""), (3, "http://example.org?/es/", None), (4, None, None), (5, "no-scheme/de/", ""),
        (6, "https://bad.com/de/1", ""), (7, "https://bad.com/en/1", ""), (8, "https://bad.com/de/2", ""), (9, "https://bad.com/de/3", ""), (10, "https://friend.net/", link("bad.com", "BAD.com")),
        (11, "https://plain.net/a", link("example.org", "unseen.net")), (12, "https://notcom/de/", ""), (12, "https://notcom/de/", ""),
    ]
    got = [tuple(r) for r in url_trust.judged_urls(spark.createDataFrame([(*p, 1) for p in pages], "page_id bigint, url string, html string, host int")).collect()]
    assert sorted(got, key=lambda r: r[0]) == [
        (1, "a.example.org", "/es/1", "example.org/es/", "block"), (2, "example.org", "/en/2", "org/", "allow"), (3, "example.org", "", None, "allow"), (4, "", "", None, "allow"), (5, "", "", None, "allow"),
        (6, "bad.com", "/de/1", "com/de/", "block"), (7, "bad.com", "/en/1", None, "block"), (8, "bad.com", "/de/2", "com/de/", "block"), (9, "bad.com", "/de/3", "com/de/", "block"),
        (10, "friend.net", "/", None, "block"), (11, "plain.net", "/a", None, "allow"), (12, "notcom", "/de/", None, "allow"), (12, "notcom", "/de/", None, "allow"),
    ]
    assert url_trust.judged_urls(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_distrust_reaches_every_host_that_links_to_a_blocked_one(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    farm = [(i, f"https://farm{i}.net/", link("bad.com")) for i in range(60)]
    others = [(100, "https://bad.com/de/1", ""), (101, "https://good.org/", link("bad.com", "liked.net")), (102, "https://liked.net/", ""), (103, "https://alone.net/", link("liked.net"))]
    got = url_trust.judged_urls(spark.createDataFrame(farm + others, "page_id bigint, url string, html string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {*range(60), 100}


def test_large_link_farms_are_blocked_among_many_blocked_hosts(spark):
    farm = [(i, f"https://farm{i}.net/", '<a href="https://bad.com/">x</a>') for i in range(400)]
    blocked = [(1000 + i, f"https://bad{i}.com/de/{i}", "") for i in range(100)]
    others = [(2000, "https://bad.com/de/1", ""), (2001, "https://fine.net/", '<a href="https://liked.net/">x</a>'), (2002, "https://liked.net/", "")]
    got = url_trust.judged_urls(spark.createDataFrame(farm + blocked + others, "page_id bigint, url string, html string")).collect()
    assert {r.page_id for r in got if r.verdict == "allow"} == {2001, 2002}


def test_last_of_equally_long_rules_wins(spark):
    pages = spark.createDataFrame([(1, "https://a.com/x/", "")], "page_id bigint, url string, html string")
    rules = [("allow", "a.com", "/x/"), ("block", "a.com", "/x/")]
    assert [url_trust.judged_urls(pages, r).first().verdict for r in (rules, rules[::-1])] == ["block", "allow"]
    assert url_trust.judged_urls(pages.where("page_id > 1")).collect() == []
