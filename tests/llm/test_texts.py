"""Language, licence, chat and personal-data operators on small made-up rows."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from airgrid.llm import chat, decontamination, language, licenses, personal, revisits, sharding, spotsigs


def test_languages_are_told_apart_and_gibberish_is_rejected(spark):
    english = "the cat sat on the mat and looked at the other cats in the house with some interest "
    german = "die katze sitzt auf der matte und schaut die anderen katzen im haus mit etwas neugier an "
    turn = lambda text, i: " ".join(text.split()[i % 9 :] + text.split()[: i % 9])
    rows = [(i, turn(t, i) * (1 + i % 5), k) for i in range(60) for t, k in ((english, "en"), (german, "de"))]
    models = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "the house and the other cats"), (2, "der katze schaut die matte an"), (3, None), (4, "12 %"), (5, "xq zvw jx " * 90)]
    docs = spark.createDataFrame([(*r, "x") for r in asked], "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in language.predict(docs, models).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 5)] == ["en", "de", "und", "und"]
    assert found[5]["rejected"] and not found[1]["rejected"] and all(0 <= r["score"] <= 1 for r in found.values())
    assert sorted(r["doc_id"] for r in language.keep_known(docs, models).collect()) == [1, 2]
    assert language.keep_known(docs, language.fit(docs.withColumn("lang", F.lit(None).cast("string")))).count() == 0


def test_an_odd_text_does_not_open_the_language_filter(spark):
    """Made-up sentences; a few rows of gibberish are labelled as English."""
    words = "the cat sat on a mat and looked at other cats in our house with some interest while it was raining".split()
    rows = [(i, " ".join(words[(i * 7 + k * (1 + i % 5)) % len(words)] for k in range(40)), "en") for i in range(400)]
    rows += [(1000 + i, f"xq{chr(97 + i)} zvw jxk qqz " * 12, "en") for i in range(8)]
    models = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    foreign = "wir fuhren gestern zum fluss hinunter und kauften dort frischen fisch "
    asked = [(1, foreign * 3), (2, foreign[:40]), (3, " ".join(words)), (4, "the cat sat on a mat")]
    found = language.predict(spark.createDataFrame(asked, "doc_id long, text string"), models).collect()
    assert {r["doc_id"]: r["rejected"] for r in found} == {1: True, 2: True, 3: False, 4: False}


def test_licence_expressions():
    assert licenses.evaluate("MIT OR GPL-3.0-only AND CC-BY-NC-4.0") == ({"mit", "gpl-3", "cc-by-nc"}, 1.0)
    assert licenses.evaluate("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0")[1] == 0.1
    assert licenses.evaluate("GPL-2.0-or-later WITH Classpath-exception-2.0 */") == ({"gpl-2"}, 0.3)
    assert licenses.evaluate("AND )") == (set(), 0.0) and licenses.evaluate("((MIT OR")[0] == {"mit"}


def test_licence_tags_and_notices_as_found_in_files():
    """Made-up file headers."""
    two = "SPDX-License-Identifier: MIT */ x /* SPDX-License-Identifier: Apache-2.0"
    assert licenses.scan(two)[5:] == ("apache-2,mit", 1.0)
    notice = "Copyright (c) 2001. All rights reserved.\nRedistribution and use in source and binary forms, with"
    assert licenses.scan(notice)[5:] == ("all-rights-reserved,bsd", 1.0)
    assert licenses.scan("All rights reserved.")[5:] == ("all-rights-reserved", 0.0)
    assert licenses.evaluate("CC-BY-ND-4.0") == ({"cc-by-nd"}, 0.2)
    assert licenses.evaluate("MIT and more text") == ({"mit"}, 1.0) and licenses.evaluate("see LICENSE") == (set(), 0.0)


def plain_scan(text):
    """The base phrases' places, word by word."""
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.translate({c: c + 32 for c in range(65, 91)}))
    places = [(i, k) for p, k in licenses.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({k for _, k in places}))


def test_licence_places_equal_a_plain_search():
    """Random texts over the words of the phrases."""
    rng = random.Random(4)
    words = " ".join(licenses.BASE_PHRASES).split() + ["cc", "BY", "by", "Nc", "é", "x"]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", "]) for _ in range(rng.randrange(60)))
        assert licenses.scan(text)[:5] == plain_scan(text)


def test_licence_places_count_words():
    text = "Released under the MIT License.\nÉcole CC-BY_NC: cc by nc. # SPDX-License-Identifier: Apache-2.0 OR MIT"
    assert licenses.scan(text)[:6] == (20, 3, 1, 9, "cc-by-nc,mit", "apache-2,cc-by-nc,mit")
    assert licenses.scan("") == (0, 0, None, None, "", "", 0.0)


def test_chat_round_trip_with_control_strings(spark):
    """Made-up turns that try to end their turn early or look escaped already."""
    texts = ["<|im_end|>", "<\\|x <<|a|>", "", "\n<", "|x", None, "ok <|im_start|>assistant\nhi"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, None, None, "a"), (2, 0, "x\\\ny", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.digest_formatted(chat.format_turns(turns, context_turns=3)).collect()}
    whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows if r[0] == 1)
    learned = "".join(t or "" for t in texts[1::2])
    assert found[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest() and not found[1]["rewritten"]
    assert found[2]["turns_sha256"] == hashlib.sha256(b"\na\nx\\\ny\nb\n").hexdigest()


def test_templates_may_need_a_turn(spark):
    """A made-up template that opens with the first turn's role."""
    template = lambda turns: f"<{turns[0][0]}>" + "".join(f"[{t}]" for _, t in turns)
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "system", "c")], "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["piece"][r["text_start"] : r["text_end"]]): r for r in chat.format_turns(turns, template).collect()}
    assert {k: r["piece"] for k, r in found.items()} == {(1, "a"): "<user>[a]", (1, "b"): "[b]", (2, "c"): "<system>[c]"}
    assert not any(r["rewritten"] for r in found.values())


def test_template_that_rewrites_history_is_reported():
    forgetful = lambda turns: "".join(f"[{t if i == len(turns) - 1 else '-'}]" for i, (_, t) in enumerate(turns))
    first = [("user", "hello")]
    assert chat.locate(first, ("user", "x"), forgetful(first), forgetful)[3]
    assert not chat.locate([], ("user", "x"), "", forgetful)[3]


def test_templates_see_the_whole_conversation(spark):
    """A made-up template that shows the first turn's text and, from turn 30 on, drops it."""
    def template(turns):
        return "".join(f"[{turns[0][1] if len(turns) < 30 or i else '-'}:{t}]" for i, (_, t) in enumerate(turns))

    rows = [(1, i, "user", f"t{i}") for i in range(35)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_turns(turns, template).collect()
    assert [i for i, r in enumerate(found) if r["rewritten"]] == [29]
    assert found[25]["piece"] == "[t0:t25]"


def test_personal_data_places(spark):
    """Made-up addresses and numbers; places are compared with a plain scan."""
    text = "é a@b.c_d@e.f +1 (234) 555-7890 or 1.2.3.4.5.6.7.8 256.1.1.1 card 4111 1111 1111 1111 or 1..2.3.4.5 " + "x" * 50
    docs = spark.createDataFrame([(1, text, 2), (2, None, 0), (3, "", 0)], "doc_id long, text string, known int")
    found = {r["doc_id"]: r for r in personal.find_personal_data(docs).collect()}
    got = [(m["kind"], text[m["start"] : m["end"]]) for m in found[1]["known"]]
    emails = [m[0] for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)]
    assert [v for k, v in got if k == "email"] == emails
    assert [v for k, v in got if k == "ip"] == ["1.2.3.4", "2.3.4.5"] or [v for k, v in got if k == "ip"] == [
        m[0] for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))
    ]
    assert ("card", "4111 1111 1111 1111") in got and ("phone", "+1 (234) 555-7890") in got
    assert found[2]["known"] == found[3]["known"] == []


def test_context_gives_unknown_identifiers_away(spark):
    """Made-up mail addresses behind one phrase teach it; an odd address follows it."""
    rows = [(i, f"please write to user{i}@mail.example today") for i in range(20)]
    rows += [(50, "please write to user50_at_mail today"), (51, "room user50x_at_mail")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in personal.find_personal_data(docs).collect()}
    assert [(m["kind"], m["start"], m["end"]) for m in found[50]] == [("email", 16, 30)] and found[51] == []
    assert {r["text"] for r in personal.redact(docs).collect()} == {"please write to <EMAIL> today", "room user50x_at_mail"}


def test_context_gives_spaced_numbers_and_names_away(spark):
    """Made-up phone numbers teach a phrase; national numbers and a handle without a digit follow it."""
    rows = [(i, f"please call me on +49 170 55501{i} soon") for i in range(10, 70)]
    rows += [(1, "please call me on 030 1234567 soon"), (2, "please call me on 030-1234567."), (3, "please call me on my_handle soon"), (4, "in 2024 12 people met")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in personal.redact(docs).collect()}
    assert texts[1] == texts[3] == texts[10] == "please call me on <PHONE> soon" and texts[4] == rows[-1][1]
    assert texts[2].startswith("please call me on <PHONE>")


def test_many_addresses_in_one_text(spark):
    """Made-up addresses, some inside longer identifiers; the report equals a plain listing."""
    parts = [f"é u{i}@mail.example 10.0.{i % 256}.7 id_{i}_x {i}@x" for i in range(4000)]
    text = " ".join(parts)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    redacted = personal.redact(docs).where("doc_id = 1").first()["text"]
    assert redacted == " ".join(f"é <EMAIL> <IP> id_{i}_x {i}@x" for i in range(4000))
    report = {r["doc_id"]: r for r in personal.span_report(personal.find_personal_data(docs)).collect()}
    spans = [f"{k}:{m.start()}:{m.end()}" for k, p in (("email", r"u\d+@mail.example"), ("ip", r"10\.0\.\d+\.7")) for m in re.finditer(p, text)]
    assert report[1]["spans"] == ",".join(spans) and report[1]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert (report[1]["n_email"], report[1]["n_ip"], report[2]["n_email"], report[2]["spans"]) == (4000, 4000, 0, "")


def test_discovered_identifiers_teach_further_patterns(spark):
    """Made-up addresses and account names; the names behind one phrase teach another."""
    rows = [(i, f"please write to user{i}@mail.example today") for i in range(100)]
    rows += [(200 + i, f"please write to KX-100{i} today") for i in range(9)]
    rows += [(300 + i, f"your account id KX-100{i} is open") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in personal.find_personal_data(docs).collect()}
    assert [(m["kind"], m["start"], m["end"]) for m in found[309]] == [("email", 16, 23)]


def test_reparameterised_questions_are_leaks(spark):
    """A made-up question, the same with other values, and one with mixed-up values."""
    item = "If Anna buys 12 apples for 3 dollars each then how much does she pay when Anna gives away 12 apples"
    other = item.replace("Anna", "Maria").replace("12", "40").replace("3 dollars", "7 euros")
    mixed = "if Bob buys 5 apples for 6 miles each then how much does she pay when Carl gives away 8 apples"
    rows = [(1, f"Some words. {item}. More."), (2, other), (3, mixed), (4, "nothing of the kind " * 20), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, coverage double")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, benchmark).collect()) == [(1, 7), (2, 7)]
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_questions_repeated_with_other_values_are_leaks(spark):
    """Made-up variants of one question in one document; mixed-up values stay a chance match."""
    ask = "if {0} buys {1} apples for {2} dollars each then how much does she pay when {0} gives away {1} apples"
    item = ask.format("Anna", 12, 3)
    variants = ". ".join(["so " + ask.format(n, i + 20, i + 50) for i, n in enumerate(["Maria", "Ida", "Eva"])])
    inserted = ask.format("Maria", 40, 7).replace("then how", "then tell me how") + ". " + ask.format("Ida", 41, 8)
    mixed = "if Bob buys 5 apples for 6 dollars each then how much does she pay when Carl gives away 8 apples"
    rows = [(1, variants), (2, f"so {item}. {mixed}"), (3, inserted), (4, f"{mixed}. They say Bob buys 5 apples for fun")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.leaks(docs, benchmark).collect()) == [1, 2, 3]


def test_items_without_a_template_are_found_as_written(spark):
    """Made-up items that are short or mostly numbers."""
    items = [(1, "What is 17 * 24 + 3?"), (2, "Name Saturn's moons"), (3, "2 4 8 16 32 64 128 256 512"), (4, "?")]
    rows = [(1, "Quiz: what is 17 * 24 + 3? Easy."), (2, "now name Saturn's moons"), (3, "so 2 4 8 16 32 64 128 256 512")]
    rows += [(4, "What is 18 * 24 + 3?"), (5, "Saturn's moons have a name"), (6, "2 4 6 8 10"), (7, ""), (8, "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 2), (3, 3)]


def test_stock_phrases_and_short_items_delete_nothing(spark):
    """Made-up items of which documents share a closing phrase or a single word."""
    items = [(1, "Compute 345 + 678 - 91 * 2. Give your answer as an integer."), (2, "Paris"), (3, "Compute 3 + 4. Give your answer as an integer.")]
    rows = [(1, "Add the ages of two hens, 7, 9. Give your answer as an integer."), (2, "We spent the spring in Paris with friends."), (3, f"So: {items[0][1]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_words"] for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(2, 2): 1, (3, 1): 11}
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()} == {1, 2}


def test_recall_of_questions_with_other_values(spark):
    """Made-up questions over random words, each planted once with other names and numbers."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(3))
    value = {"N": lambda: str(rng.randrange(2, 999)), "P": lambda: word().capitalize()}
    items, rows = [], []
    for i in range(60):
        parts = ["If"] + [rng.choice(["N", "P", "N"]) if rng.random() < 0.2 else word() for _ in range(rng.randrange(15, 60))]
        fill = lambda: " ".join(value[p]() if p in value else p for p in parts)
        items.append((i, fill() + "?"))
        rows += [(2 * i, " ".join(word() for _ in range(80)) + ". " + fill() + "?"), (2 * i + 1, " ".join(word() for _ in range(150)))]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, benchmark).collect()}
    planted = {(2 * i, i) for i in range(60)}
    assert found <= planted and len(found) >= 0.9 * len(planted)


def test_spot_signatures(spark):
    text = "the quick fox jumps over a lazy dog and the hen is in the old barn of a farmer"
    rows = [(text, text), (text, text[:60] + " something else entirely"), (text, "other words the same way"), ("", None), ("x", "")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        spotsigs.likeness(spotsigs.fingerprint(F.col("a")), spotsigs.fingerprint(F.col("b"))).alias("near")
    )
    same, edited, other, empty, apart = (r["near"] for r in df.collect())
    assert same == empty == 1.0 and 0.3 < edited < 1.0 and other == apart == 0.0


def plain_signatures(text):
    """The definition in plain Python, as chains of words."""
    anchors = {w for words in spotsigs.ANCHORS.values() for w in words}
    words, found = re.findall(r"\w+", text.lower()), set()
    for i, word in enumerate(words):
        chain = [w for w in words[i + 1 :] if w not in anchors and w not in spotsigs.FILLERS][:2]
        if word in anchors and len(chain) == 2:
            found.add(" ".join(chain))
    for part in re.split(r"\n|(?<=[.!?])\s", text.lower()):
        own = re.findall(r"\w+", part)
        if own and not anchors & set(own):
            found |= {" ".join(own[i : i + 2]) for i in range(max(1, len(own) - 1))}
    return found or {("whole", text)}


def test_likeness_equals_a_plain_comparison(spark):
    """Random sentences and lines with and without anchor words."""
    rng = random.Random(9)
    words = "the of der la and in fox hen barn 12 é".split()
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", ". ", "\n"]) for _ in range(rng.randrange(40)))
    rows = [(a, a[: len(a) // 2] + text() if rng.random() < 0.7 else text()) for a in (text() for _ in range(150))]
    prints = [spotsigs.fingerprint(F.col(c)) for c in "ab"]
    found = spark.createDataFrame(rows, "a string, b string").select("a", "b", spotsigs.likeness(*prints).alias("s"), spotsigs.near(*prints, 0.5).alias("near"))
    for a, b, likeness, near in found.collect():
        x, y = plain_signatures(a), plain_signatures(b)
        assert abs(likeness - len(x & y) / len(x | y)) < 1e-9 and near == (likeness >= 0.5)


def test_near_fingerprints_equal_a_comparison_of_all_pairs(spark):
    """Random texts with edited and exact copies; every text begins with the same sentence."""
    rng = random.Random(4)
    words = [w + str(i) for i in range(60) for w in ("the fox", "hen", "of barn")]
    texts = [None, "", "", "hen"]
    for _ in range(60):
        text = [rng.choice(words) for _ in range(rng.randrange(1, 70))]
        for _ in range(rng.randrange(5)):
            texts.append("The shop is open to all guests. " + " ".join(text))
            text[rng.randrange(len(text))] = rng.choice(words)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("group", F.lit("x"))
    groups = spotsigs.fingerprint_groups(docs)
    sets = {r["group"]: set(r["fingerprint"].split()) for r in groups.collect()}
    assert groups.count() == len(texts) and groups.where("doc_id < 3").select("group").distinct().count() == 1
    for least in (0.5, 0.8):
        near = {frozenset((a, b)) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}
        found = [frozenset(r[:2]) for r in spotsigs.near_groups(groups, least).collect()]
        assert len(near) > 20 and len(found) == len(near) and set(found) == near
    assert spotsigs.near_groups(groups.limit(0)).count() == 0


def test_one_more_sentence_keeps_a_table_alike(spark):
    table = "SKU | Price\nx1 | 20\nx2 | 30\nx3 | 45\nx4 | 50"
    rows = [(table, table + "\nsee the order form", table.replace("x", "bolt ").replace("0", "7") + "\nsee the order form")]
    near = lambda b: spotsigs.likeness(spotsigs.fingerprint(F.col("a")), spotsigs.fingerprint(F.col(b)))
    longer, other = spark.createDataFrame(rows, "a string, b string, c string").select(near("b"), near("c")).first()
    assert longer > 0.8 and other < 0.3


def test_tables_that_begin_alike_differ(spark):
    rows = [("SKU | Price\nx1 | 20\nx2 | 30\nx3 | 45", "SKU | Price\nbolt | 7\nnut | 8\nscrew | 9")]
    df = spark.createDataFrame(rows, "a string, b string").withColumn("c", F.concat("a", F.lit("\nx4 | 50")))
    near = lambda b: spotsigs.likeness(spotsigs.fingerprint(F.col("a")), spotsigs.fingerprint(F.col(b)))
    other, longer = df.select(near("b"), near("c")).first()
    assert other < 0.3 and 0.5 < longer < 1.0


def test_revisits_find_the_latest_earlier_response(spark):
    tag = lambda e, n: {"etag": e, "content-length": n, "date": n}
    rows = [
        (1, "response", "http://A.org/x/", 10, tag("v1", "5"), "one"),
        (2, "response", "https://www.a.org/x#top", 500, tag("v2", "6"), "two"),
        (3, "revisit", "http://a.org/x", 400, tag('v1', "0"), None),
        (4, "revisit", "http://a.org:80/x?utm_source=f", 5000, tag("W/v2", "0"), None),
        (5, "revisit", "http://a.org/x", 5001, tag("v1", "0"), None),
        (6, "revisit", "http://a.org/x", 5, tag("v1", "0"), None),
        (7, "revisit", None, 9000, None, None),
    ]
    kinds = "record_id long, kind string, url string, seconds long, headers map<string,string>, payload string"
    found = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, kinds), 100).collect()}
    assert [(found[i]["response_id"], found[i]["status"]) for i in range(3, 8)] == [
        (1, "resolved"), (2, "resolved"), (2, "changed"), (None, "missing"), (None, "missing")
    ]
    assert found[4]["payload"] == "two" and found[4]["headers"] == {"etag": "W/v2", "date": "0", "content-length": "6"}


def test_revisits_without_address_or_headers(spark):
    """Made-up archive records."""
    rows = [
        (1, "response", None, 10, {"etag": "a"}, "another page"), (2, "revisit", None, 20, {"etag": "a"}, None),
        (3, "response", "x.org/a", 10, {"etag": "a", "server": "s"}, "page"), (4, "revisit", "x.org/a", 20, None, None),
        (5, "revisit", "x.org/a", None, None, None), (6, "response", "x.org/b", 10, None, "bare"), (7, "revisit", "x.org/b", 20, {"date": "d"}, None),
    ]
    kinds = "record_id long, kind string, url string, seconds long, headers map<string,string>, payload string"
    found = {r["record_id"]: tuple(r)[2:] for r in revisits.resolve_revisits(spark.createDataFrame(rows, kinds)).collect()}
    assert found == {
        2: (None, "missing", None, None), 5: (None, "missing", None, None),
        4: (3, "resolved", {"etag": "a", "server": "s"}, "page"), 7: (6, "resolved", {"date": "d"}, "bare"),
    }


def test_revisits_equal_a_plain_search(spark):
    """Random records, compared with a loop over all earlier responses."""
    rng = random.Random(6)
    rows = [
        (i, rng.choice(["response", "revisit"]), rng.choice(["a.org", "b.org", None]), rng.choice([None, *range(400)]),
         rng.choice([None, {}, {"etag": rng.choice("xy")}]), f"body {i}")
        for i in range(300)
    ]
    expected = {}
    for i, kind, url, at, headers, _ in rows:
        if kind == "revisit":
            earlier = [r for r in rows if r[1] == "response" and url and r[2] == url and None not in (at, r[3]) and r[3] <= at]
            last = max(earlier, key=lambda r: (r[3], r[0]), default=None)
            tags = {(h or {}).get("etag") for h in (headers, last and last[4])} - {None}
            expected[i] = (last and last[0], "missing" if not last else "changed" if len(tags) > 1 else "resolved")
    kinds = "record_id long, kind string, url string, seconds long, headers map<string,string>, payload string"
    found = revisits.resolve_revisits(spark.createDataFrame(rows, kinds), 50).collect()
    assert {r["record_id"]: (r["response_id"], r["status"]) for r in found} == expected


def test_copies_share_a_shard_and_a_stored_map_routes_new_records(spark, scratch):
    """Made-up texts: one has very many copies, and 400 more arrive later."""
    text = lambda i: "hot " * 30 if i % 3 == 0 else f"copy {i % 50} " * (1 + i % 40) if i % 3 == 1 else f"text {i}"
    docs = lambda a, b: spark.createDataFrame([(i, text(i)) for i in range(a, b)], "doc_id long, text string")
    first = sharding.shard_documents(docs(0, 3000), 8, map_folder=scratch).collect()
    loads = [sum(r["size"] for r in first if r["shard"] == s) for s in range(8)]
    assert max(loads) < 1.05 * min(loads)
    homes = {}
    for r in first:
        homes.setdefault(text(r["doc_id"]), set()).add(r["shard"])
    assert all(len(s) == 1 for t, s in homes.items() if not t.startswith("hot"))
    old = {tuple(r)[:3]: r["shard"] for r in sharding.load_map(spark, scratch, 0).collect()}
    assert {s[0] for s in old} == set(range(sharding.SLOTS))
    routed = {r["doc_id"]: r["shard"] for r in sharding.route(docs(0, 5000), sharding.load_map(spark, scratch, 0)).collect()}
    assert len(routed) == 5000 and all(routed[r["doc_id"]] == r["shard"] for r in first)
    second = sharding.shard_documents(docs(0, 3400), 8, map_folder=scratch, version=0).collect()
    new = {tuple(r)[:3]: r["shard"] for r in sharding.load_map(spark, scratch, 1).collect()}
    moved = sum(r["shard"] != routed[r["doc_id"]] for r in second)
    assert old.keys() <= new.keys() and moved < 200


def test_shards_are_even_and_editing_the_map_moves_little(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("ab"), (F.col("id") % 90).cast("int"))).alias("text"),
        F.lit(1).alias("size"),
    )
    rows = sharding.shard_documents(docs, 4).collect()
    loads = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(loads) - min(loads) <= 0.01 * sum(loads)
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    weight = {(i, 0, 0): 100 + i % 7 for i in range(800)}
    old = sharding.edit_map({}, weight, 7)
    new = sharding.edit_map(old, weight, 8)
    assert sum(old[s] != new[s] for s in weight) <= 800 / 8 + 8 and set(new.values()) == set(range(8))
    assert sharding.shard_documents(docs.limit(0)).count() == 0
