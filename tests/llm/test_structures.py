"""Phrase collocations, conversation repair and page texts on small rows that the tests make up."""

from __future__ import annotations

import random

import plain_structures as plain
import pytest

from wordtally.llm.collocations import collocations
from wordtally.llm.conversation_repair import (cheapest_edits, conversation_report,
                                               repair_conversations)
from wordtally.llm.html_templates import extract_main_text, main_text

REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


@pytest.mark.parametrize("support,k", [(10, 2000), (3, 20)])
def test_collocations_equal_a_plain_count(spark, support, k):
    pick = random.Random(5)
    words = ["new", "York", "CITY", "of", "the", "a b", "ß", "été", "to-day", "x"]
    rows = [(pick.choice(["en", "fr", None, "und"]),
             "".join(pick.choice(words) + pick.choice([" ", " ", "\t", ", ", "\x0b", ". "])
                     for _ in range(pick.randint(0, 60)))) for _ in range(120)]
    rows += rows[:20] + [("en", None), ("en", ""), (None, " \t"), ("de", "only here " * 2000)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    got = [tuple(r) for r in collocations(docs, k=k, support=support).collect()]
    assert sorted(got) == sorted(plain.collocations(rows, k, support)) and got
    assert collocations(docs.limit(0)).collect() == []


def test_two_searches_find_the_least_of_the_cheapest_edits():
    pick = random.Random(7)
    for _ in range(3000):
        rows = "".join(pick.choices("suaoSUAOxuaua", k=pick.randint(0, 12)))
        assert cheapest_edits(rows)[:2] == plain.least_edits(rows), rows


@pytest.mark.parametrize("rows_per_part", [1000, 3])
def test_repaired_conversations_equal_a_plain_repair(spark, rows_per_part):
    # Made-up chats: repeated, blank and cut messages, null turns and roles, one long conversation.
    pick = random.Random(9)
    texts = ["Yes.", "Why?", "I think", " ", "", None, "Né!", "Go on.\n", "No"] + [f"T{i}." for i in range(30)]
    rows = [(0 if i % 3 == 0 else i // 6, pick.choice([None, *range(40)]),
             pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             pick.choice(texts)) for i in range(400)]
    chats = spark.createDataFrame(rows + rows[:9], "conv_id long, turn long, role string, text string")
    repaired = repair_conversations(chats.repartition(5), rows_per_part=rows_per_part)
    got = {r["conv"]: tuple(r[c] for c in REPORT) for r in conversation_report(repaired).collect()}
    assert got == plain.conversation_reports(rows + rows[:9])
    assert conversation_report(repair_conversations(chats.limit(0))).collect() == []


def test_an_article_is_kept_whole_and_nothing_else():
    page = """<!DOCTYPE html><title>T</title><script>var t="</p>";</script><nav><ul><li><a href=/>Home</a></ul>
    </nav><!-- <p>no</p> --><div class="ad">Buy</div><article class="has-sidebar"><h1>One &amp; two</h1>
    <p><b>Open <i>bold</i><br><p>Next&nbsp;one<form>Mail</form><ul><li>x<li>y</ul><div class=comments>
    <article>Nice!</article></div> end</article><footer>&copy;</footer>"""
    assert main_text(page) == "One & two\n\nOpen bold\n\nNext one\n\nx\n\ny\n\nend"
    assert main_text("") == main_text("<p></p><script>never closed") == ""
    assert main_text("a < b <unclosed") == "a < b <unclosed"


def test_texts_that_come_with_their_element_are_template(spark):
    page = ("<body><div class=x1><a href=/>Home</a></div><div class=x2>All rights reserved</div>"
            "<div class=text><p>Story {0}<p>Same words<p>More {0}</div>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(5)]
    rows += [(9, None, None), (10, "http://b.example/", page.format(10)), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r["page_id"], r["text"]) for r in extract_main_text(pages).collect())
    assert got[:6] == [(i, f"Story {i}\n\nMore {i}") for i in (0, 0, 1, 2, 3, 4)]
    everything = "Home\n\nAll rights reserved\n\nStory 10\n\nSame words\n\nMore 10"  # one page, no template
    assert got[6:] == [(9, ""), (10, everything)]
    assert extract_main_text(pages.limit(0)).collect() == []
