"""Linking made-up messages by what they quote."""

from lumenpost.llm.quoted_replies import conversations

SCHEMA = "channel string, message_id long, role string, text string"


def test_messages_are_linked_by_their_quotes(spark):
    rows = [
        ("a", 1, "user", "Where is it?\nI looked."), ("a", 2, "bot", "> where  is it?\n> I looked.\nHere."),
        ("a", 3, "user", "> > Where is it?\n> > I looked.\n> Here.\nThanks"), ("a", 4, "user", "> I looked.\nMe too"),
        ("a", 5, "bot", "> never said\nHm"), ("b", 6, "user", "> Here.\nOther channel"), (None, 7, None, None),
        ("a", 8, "user", "Here."), ("a", 9, "user", "> Here.\nno context"), ("a", 9, "user", "> Here.\nno context"),
    ]
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text)
             for r in conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        1: (1, 0, None, "Where is it?\nI looked."), 2: (1, 1, 1, "Here."), 3: (1, 2, 2, "Thanks"),
        4: (1, 1, 1, "Me too"), 5: (5, 0, None, "> never said\nHm"), 6: (6, 0, None, "> Here.\nOther channel"),
        7: (7, 0, None, ""), 8: (8, 0, None, "Here."), 9: (8, 1, 8, "no context")}
    assert conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation_keeps_its_order(spark):
    rows = [("a", i, "user", (f"> message {i - 1}\n" if i else "") + f"message {i}") for i in range(300)]
    found = conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conversation_id, r.depth, r.message_id) for r in found} == {(0, i, i) for i in range(300)}


def test_any_passage_or_line_of_a_quote_links_it(spark):
    """Made-up replies whose quotes aren't one whole message."""
    rows = [
        ("a", 1, "u", "First\n\nthe long question about trains"), ("a", 2, "u", "Other\n\nshort one"),
        ("a", 3, "b", "> somebody wrote:\n> the long question about trains\nnine"),
        ("a", 4, "b", "> short one\nyes\n> the long question about trains\nten"),
        ("a", 5, "b", "> \n> never said here\nwhat"), ("a", 6, "b", "> never said here\nhm\n> short one\nno"),
    ]
    found = {r.message_id: (r.parent_id, r.text) for r in conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (None, rows[0][3]), 2: (None, rows[1][3]), 3: (1, "nine"), 4: (1, "yes\nten"),
                     5: (None, rows[4][3]), 6: (2, "> never said here\nhm\nno")}


def test_repeated_exchanges_link_to_the_latest_that_fits(spark):
    """A made-up greeting said over and over; deeper quotes tell the branches apart."""
    rows = [("a", i, "u", (f"> {said[i - 1]}\n" if i else "") + said[i])
            for said in [["hi", "hello", "hi", "hello", "next"]] for i in range(5)]
    rows += [("b", 10, "u", "one"), ("b", 11, "u", "two"), ("b", 12, "u", "> one\nwhy"), ("b", 13, "u", "> two\nwhy"),
             ("b", 14, "u", "> > one\n> why\nso"), ("b", 15, "u", "> > two\n> why\nso"),
             ("b", 16, "u", "> > > one\n> > why\n> so\nend")]
    found = {r.message_id: r.parent_id for r in conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: None, 1: 0, 2: 1, 3: 2, 4: 3, 10: None, 11: None, 12: 10, 13: 11, 14: 12, 15: 13, 16: 14}
