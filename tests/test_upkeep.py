"""Keeping a lead list fresh: changes, contacts met twice, guessed addresses and profiles, on rows made up for each case."""

import pytest

from leadloom.functions.domains import SuffixRules
from leadloom.functions.text import plain_letters
from leadloom.operators import emails as em
from leadloom.operators import scoring as sc

IN = "https://linkd.example/in/"


def rows(df, columns):
    return sorted(map(tuple, df.select(*columns.split()).collect()), key=str)


def test_lead_changes(spark):
    schema = ("domain string, rank int, tier string, hiring_signal string, tech_stack_tier string, funding_intent string, "
              "new_sales_hire_tier string, linkedin_post_topic string")
    hot, warm = "Tier 1 (Hot)", "Tier 2 (Warm)"
    old = spark.createDataFrame([("a", 1, hot, "Yes", "HIGH", None, None, None), ("b", 2, warm, "No", None, "MED", None, None),
                                 ("c", 3, warm, "Yes", None, None, None, "MED")], schema)
    new = spark.createDataFrame([("b", 1, hot, "Yes", None, "HIGH", None, "HIGH"), ("a", 2, warm, "No", "MED", None, "HIGH", None),
                                 ("d", 3, warm, "No", "MED", None, None, None)], schema)
    assert rows(sc.lead_changes(old, new), "domain change old_rank new_rank gained lost") == [
        ("a", "down", 1, 2, ["new_hire"], ["hiring"]), ("b", "up", 2, 1, ["hiring", "post"], []),
        ("c", "gone", 3, None, [], ["hiring", "post"]), ("d", "new", None, 3, ["tech_stack"], [])]
    assert rows(sc.lead_changes(old.limit(0), new.limit(0)), "domain") == []


def contacts(spark, people):
    """(domain, name, slug, email, score) as scored contacts in order of arrival."""
    return spark.createDataFrame(
        [(d, n, s and IN + s, e, score, 0, k, 0) for k, (d, n, s, e, score) in enumerate(people)],
        "domain string, contact_name string, contact_linkedin_url string, email string, lead_score int, source_rank int, seq bigint, position int")


def test_recipients_chain_through_profiles_and_mailboxes(spark):
    scored = contacts(spark, [
        ("a.com", "Ann", "zoe", None, 90), ("b.com", "Ann L", "ZOE/", " Team@b.com ", 20), ("c.com", "Cy", None, "team@B.com", 30),
        ("c.com", "Same Name", None, None, 50), ("d.com", "Same Name", None, " ", 50),
        ("d.com", "Alone", "alone", "alone@d.com", 50),
        ("e.com", "First", "twin", None, 10), ("f.com", "Second", "twin", None, 10)])
    found = em.repeat_recipients(scored)
    assert rows(found, "recipient contact_name contacts mail") == [
        ("team@b.com", "Ann L", 3, False), ("team@b.com", "Ann", 3, False), ("team@b.com", "Cy", 3, True),
        ("twin", "First", 2, True), ("twin", "Second", 2, False)]
    assert rows(em.repeat_recipients(scored.limit(0)), "recipient") == []


def test_a_text_that_is_slug_and_address_links_nobody(spark):
    assert rows(em.repeat_recipients(contacts(spark, [("a.com", "A", "x@a.com", None, 1), ("b.com", "B", None, "x@a.com", 1)])), "recipient") == []


@pytest.mark.parametrize(("text", "want"), [("Zoë O’Neil", "zoeoneil"), ("É́LAN ", "elan"), ("Łuk", "łuk"), ("", ""), (None, None)])
def test_plain_letters(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(plain_letters("t")).first()[0] == want


def test_guesses_follow_the_pattern_with_most_addresses(spark):
    known = spark.createDataFrame([
        ("Ann", "Lee", "alee@a.com", "www.a.com"), ("Ann", "Lee", " ALEE@a.com", "a.com"), ("Bo", "Ray", "bo.ray@a.com", "a.com"),
        ("Cy", "O'Fox", "cy.ofox@a.com", "a.com"), ("Zoë", "Ott", "zoe.ott@mail.a.com", "a.com"), ("Zoë", "", "zoe@b.com", "b.com"),
        ("Ed", "Poe", "epoe@c.com", "c.com"), ("Flo", "Poe", "flo@c.com", "c.com"), ("Gus", "Poe", None, None)],
        "first_name string, last_name string, email_address string, org_domain string")
    sheet = spark.createDataFrame([
        ("a.com", "Éva  de Wit", None), ("a.com", "Bo Ray", None), ("a.com", "Mono", None), ("a.com", "Has Mail", "x@a.com"), ("a.com", "Gone Away", None),
        ("b.com", "Ida Low", None), ("c.com", "Ida Low", None), ("c.com", None, None)], "domain string, contact_name string, email string")
    enriched = spark.createDataFrame([("a.com", "Gone Away", "other_domain:z.com"), ("a.com", "Bo Ray", "not_found")],
                                     "domain string, full_name string, email_status string")
    rules = SuffixRules.from_table(spark.createDataFrame([("com", "normal")], "suffix string, kind string"))
    assert rows(em.email_guesses(sheet, enriched, known, rules), "domain contact_name guess pattern support taken") == [
        ("a.com", "Bo Ray", "bo.ray@a.com", "first.last", 2, True), ("a.com", "Éva  de Wit", "eva.dewit@a.com", "first.last", 2, False),
        ("c.com", "Ida Low", "ilow@c.com", "flast", 1, False)]
