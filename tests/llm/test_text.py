"""Personal data, benchmark leaks, page texts, chats and quality scores on small made-up rows."""

import random
import re

import pytest

from quarry.llm import chat, decontamination, extraction, privacy, quality


def prose(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


# All addresses, numbers and names below are made up for the tests.
def test_personal_data_spans(spark):
    texts = ["é mail a.b@c-d.example.org, x@y", "ip 10.0.0.255 not 10.0.0.256 nor 1.2.3", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +44 (20) 7946-0958 now", None, "", "a" * 20_000 + "@", "1" * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in privacy.find_personal_data(rows).collect()}
    assert [[(s.kind, s.start, s.end) for s in got[i].base] for i in range(8)] == [
        [("email", 7, 26)], [("ip", 3, 13)], [("card", 5, 24)], [("phone", 5, 23)], [], [], [], []]
    assert got[3].redacted == "call <phone> now"


def test_words_that_give_a_value_away(spark):
    rng = random.Random(1)
    rows = [(i, f"{prose(rng, 9)} zorblatt writes from z@mail.example {prose(rng, 9)}") for i in range(6)]
    rows += [(10 + i, f"{prose(rng, 9)} writes from {prose(rng, 9)}") for i in range(20)] + [(40, "ask Zorblatt about it")]
    got = {r.doc_id: r for r in privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[40].redacted == "ask <term> about it"
    assert all(not got[10 + i].terms for i in range(20)) and all(len(got[i].terms) == 1 for i in range(6))


# The names, user names and addresses are made up for the test.
def test_words_of_a_signature_give_a_value_away(spark):
    rng = random.Random(6)
    sign = "kind regards zorblatt quimby senior clerk harbour office north quay {} harbour office north quay senior clerk kind regards"
    rows = [(i, f"{prose(rng, 60)} {sign.format('z@mail.example')}") for i in range(6)]
    copy = prose(rng, 60).split()
    rows += [(10 + i, " ".join([*copy[:i], "edited", *copy[i + 1:], "copyword c@mail.example"])) for i in range(6)]
    rows += [(20, "ask Quimby or Zorblatt, not copyword")]
    got = {r.doc_id: r for r in privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[20].redacted == "ask <term> or <term>, not copyword"


# The user names, numbers and addresses are made up for the test.
def test_user_names_and_numbers_give_a_value_away(spark):
    rng = random.Random(7)
    rows = [(i, f"{prose(rng, 20)} jdoe42 staff 77123 j@mail.example +44 20 7946 0958 {prose(rng, 20)}") for i in range(6)] + [(20, "jdoe42 has 77123 and 7946")]
    got = {r.doc_id: r for r in privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[20].redacted == "<term> has <term> and 7946"


def test_leaks_are_found_also_with_a_changed_word(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, 50)) for i in range(20)] + [(20, "one two three"), (21, None), (22, "")]
    changed = items[3][1].split()
    changed[20] = "changed"
    docs = [(1, prose(rng, 80) + ". " + items[0][1].upper() + "! " + prose(rng, 30)), (2, " ".join(changed)), (3, prose(rng, 200)),
            (4, " ".join(items[5][1].split()[:20])), (5, None), (6, "One, two; three."), (None, items[7][1]), (1, prose(rng, 9))]
    got = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 0), (2, 3), (6, 20), (None, 7)}


def test_leaks_are_found_without_their_first_or_last_words(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, 59)) for i in range(60)]
    docs = [(i, " ".join([*prose(rng, 30).split(), *(t.split()[7:] if i % 2 else t.split()[:-7]), *prose(rng, 30).split()])) for i, t in items]
    got = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, round(r.similarity, 3)) for r in got.collect()} == {(i, i, round(48 / 62, 3)) for i in range(60)}


def test_short_items_are_found_inside_longer_texts(spark):
    items = spark.createDataFrame([(1, "one two three"), (2, "Zebra"), (3, "two one")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "we count one, two, three and then go on"), (2, "a zebra stands by the old river bank")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in decontamination.leaks(docs, items).collect()} == {(1, 1, 2, 3), (2, 2, 1, 1)}


def test_chats_read_back(spark):
    tricky = ["</s>", r"<\/s>", r"<\\s> [/INST] [INST]", "<", "<</s></s>", "", None, "line\nline é"]
    rows = [(1, k, "assistant" if k % 2 else "user", t, "x") for k, t in enumerate(tricky)] + [(2, 0, " [/INST]</s>", "a", "x"), (2, 0, None, "b", "x"), (None, None, "assistant", "c", "x")]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string"))
    parsed = {r.conv_id: [(t.role, t.text) for t in r.turns]
              for r in chats.select("conv_id", chat.Template().parse(chats.formatted).alias("turns")).collect()}
    assert parsed == {1: [(r[2], r[3] or "") for r in rows[:8]], 2: [("", "b"), (" [/INST]</s>", "a")], None: [("assistant", "c")]}
    back = {r.conv_id: r for r in chat.read_back(chats).collect()}
    assert back[1].loss_chars == sum(len(t or "") for t in tricky[1::2]) and back[1].n_turns == 8


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain <b>words", ""),
    ("<title>T</title><nav><a href=x>Home</a></nav><article><h1>Short &amp; sweet</h1><p>One<br>two&nbsp; three<p class='comment'>Nice!</article><footer>Us</footer>", "Short & sweet\nOne two three"),
    ("<div id=cookie-notice>We use the cookies that are on the site for all of you and for us to see what it is.</div><script>if (a < b) '</p>'</script>"
     "<div><h2>Head</h2><p>It was the best of the times and it was the worst of the times for all that were in the town.</p></div>",
     "Head\nIt was the best of the times and it was the worst of the times for all that were in the town."),
    *[(f"{start}<p>It was the best of the times and it was the worst of the times for all that were in the town.</p><p class=comment>Nice!</p>",
       "It was the best of the times and it was the worst of the times for all that were in the town.")
      for start in ("<body class='single no-sidebar'>", "<div class='elementor-widget'>", "<div class='no-sidebar'>", "<form id=page>", "<div class='ad-free'><article>")],
    ("<article><h1><a href=x>Linked headline</a></h1><p>One two.</p><ol><li><a href=y>A reference</a></ol></article>"
     "<div class=related><article><p>Another story</p></article></div>", "Linked headline\nOne two.\nA reference")])
def test_main_text(html, text):
    assert extraction.main_text(html or "") == text


RUSSIAN = "Вчера вечером в старом городе открылась выставка, на которой показали редкие карты и письма путешественников."
ITALIAN = "Ieri sera nella città vecchia si è aperta una mostra che presenta mappe rare e lettere dei viaggiatori di un tempo."


@pytest.mark.parametrize("line", [RUSSIAN, ITALIAN])
def test_pages_without_article_elements_keep_their_text(line):
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>{line[:12]} {i}</a></li>" for i in range(6)) + "</ul>"
    page = f"<body>{menu}<div><h1>{line[:24].strip()}</h1><p>{line}<p>{line} 2<p>{line[:30].strip()}</div><footer>{line}</footer></body>"
    assert extraction.main_text(page) == "\n".join([line[:24].strip(), line, f"{line} 2", line[:30].strip()])


def test_an_icon_hides_no_text():
    assert extraction.main_text("<article><p>One <svg class='a'/> two</p><p>Three<svg><title>x</title></svg></p></article>") == "One two\nThree"


def test_most_pages_do_not_need_their_article_element(spark, sf01):
    pages = [r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").where("html is not null").collect()]
    same = sum(extraction.main_text(re.sub(r"<(/?)(article|main)\b", r"<\1div", h)) == extraction.main_text(h) for h in pages)
    assert same >= 0.95 * len(pages)


def test_quality_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(20, 200)) if i % 3 else " ".join(w.upper() + "!!" for w in prose(rng, rng.randint(20, 200)).split())) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.scored(docs, quality.train(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)) >= 295
    assert 0 <= got[900] <= 1 and 0 <= got[None] <= 1
    with pytest.raises(ValueError):
        quality.train(docs, labels.where("quality = 1"))


# The junk is made up for the test.
def test_quality_sees_junk_late_in_a_text(spark):
    rng = random.Random(8)
    junk = [prose(rng, 40, "QXZ#!") for _ in range(30)]
    rows = [(i, prose(rng, 2600) + ("" if i % 2 else " " + " ".join(rng.choices(junk, k=60)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int"))
    assert any(j[:20].encode() in model.bad for j in junk)
    got = {r.doc_id: r.score for r in quality.scored(docs, model).collect()}
    assert all((got[i] >= 0.5) == (i % 2 == 1) for i in range(80, 120))
