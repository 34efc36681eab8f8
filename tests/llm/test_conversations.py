import hashlib
import itertools
import random
import re

from hydroclim.llm import conversations
from hydroclim.llm.conversations import Audits, damaged, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
INITIALS = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Cost, audit and repaired turns by trying every audit with up to three insertions."""
    faults, seen = [], set()
    for role, text in rows:
        solid = text.strip(" \t\n\x0b\f\r")
        faults.append("gone" if not solid or (role, text) in seen else "cut" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    found = []
    for inserted in range(4):
        for places in itertools.combinations(range(len(rows) + inserted), inserted):
            for letters in itertools.product("KRD", repeat=len(rows)):
                rest, audit = iter(letters), ""
                for place in range(len(rows) + inserted):
                    audit += "I" if place in places else next(rest)
                odd, cost, place, output = (len(audit) - audit.count("D")) % 2, 0, 0, []
                turns = iter(zip(rows, faults))
                for letter in audit:
                    (role, text), fault = next(turns) if letter != "I" else (("", ""), None)
                    cost += {"K": 0, "R": 3, "D": 4, "I": 3}[letter]
                    if letter == "D":
                        continue
                    cost += 3 * (fault == "cut") + 1000 * (fault == "gone")
                    output.append((role if letter == "K" else ["user", "assistant"][(place - odd) % 2], text))
                    place += 1
                if cost < 1000 and INITIALS.fullmatch("".join(role[:1] for role, _ in output)):
                    found.append((cost, audit, output))
    return min(found, key=lambda one: one[:2])


def made_up(count, seed):
    """Short conversations made up for the test, with wrong roles, blank, cut and repeated turns."""
    chance = random.Random(seed)
    texts = ["Hello.", "Fine!", "Is it?", "cut off", " \t", "", "Öl. \n", "a.b"]
    return [[(chance.choice(["system", "user", "assistant", "user", "assistant", " "]), chance.choice(texts)) for _ in range(chance.randrange(1, 6))]
            for _ in range(count)]


def test_audits_equal_brute_force(spark):
    talks = made_up(120, 3)
    rows = [(n, turn, role, text) for n, talk in enumerate(talks) for turn, (role, text) in enumerate(talk)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = {row.conv_id: row for row in repair_conversations(frame).collect()}
    stays = {}
    for row in repaired_turns(frame).orderBy("conv_id", "place").collect():
        stays.setdefault(row.conv_id, []).append((row.role, row.text))
    for n, talk in enumerate(talks):
        cost, audit, output = cheapest(talk)
        text = "\n".join(f"{role}:{text}" for role, text in output)
        assert (result[n].cost, result[n].audit, stays.get(n, [])) == (cost, audit, output), talk
        assert result[n].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_faults_gaps_and_nulls(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "well"), (1, None, None, None), (1, 7, "assistant", "Yes."),
            (2, None, "user", None), (None, 4, "user", "Who?"), (None, 5, "assistant", "Me.")]
    result = {row.conv_id: row for row in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = result[1]
    # In order: null turn, user 0, assistant 3, user 3, assistant 7.
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (5, 1, 1, 1, 1, 12, "DKDDK")
    assert (result[2].gaps, result[2].blank, result[2].audit, result[2].repaired_sha256) == (0, 1, "D", hashlib.sha256().hexdigest())
    assert (result[None].cost, result[None].audit) == (0, "KK")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_damage_keeps_every_conversation(spark, tmp_path):
    rows = [(n, turn, ["user", "assistant"][turn % 2], f"Turn {turn}. Of {n}!") for n in range(300) for turn in range(1 + n % 4)]
    frame = spark.createDataFrame(rows, SCHEMA)
    hurt = damaged(frame)
    assert {row.text for row in hurt.collect()} >= {"", "Turn 0. Of 1!"}
    frame.write.parquet(f"{tmp_path}/conversations.parquet")
    result = conversations.damaged_conversation_repairs(spark, str(tmp_path)).collect()
    assert sorted(row.conv_id for row in result) == list(range(300))
    gone = {row.conv_id for row in frame.select("conv_id").distinct().collect()} - {row.conv_id for row in hurt.filter("present").collect()}
    assert gone and all(row.audit == "" and row.cost == 0 for row in result if row.conv_id in gone)


def test_order_of_long_shared_audits():
    chance, audits, kept = random.Random(1), Audits(), [(0, "")]
    for _ in range(3000):
        node, text = chance.choice(kept[-40:])
        letter = chance.choice("DKKKKI")
        kept.append((audits.add(node, letter), text + letter))
    for _ in range(5000):
        (one, first), (other, second) = chance.choice(kept), chance.choice(kept)
        assert audits.text(one) == first
        assert audits.less(one, other) == (first < second)


def test_letters_decide_when_hashes_collide(monkeypatch):
    monkeypatch.setattr(conversations, "PRIME", 3)
    test_order_of_long_shared_audits()
