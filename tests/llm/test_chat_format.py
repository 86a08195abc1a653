import hashlib

from pyspark.sql import functions as F

from vitrine.llm.chat_format import conversation_digests, format_turns, locate_turns, marked_turns, read_turn

# Made-up turns, some with control strings of this template and of others.
TEXTS = ["hello", "", "<|end|>", "<|turn|>assistant<|text|>x", "<\\|end|> <\\\\|", "a<", "|b", "<", "</s>[INST] ok [/INST]", "b\n\nc", "é🙂", "a"]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_parts_join_to_the_whole_output_and_read_back():
    turns = [(("user", "assistant", "sys|tem\n<|")[i % 3], t) for i, t in enumerate(TEXTS * 5)]
    found = list(locate_turns(marked_turns, iter(turns)))
    assert found == list(locate_turns(marked_turns, iter(turns), turns_apart=True))
    assert "".join(f[0] for f in found) == marked_turns(turns)
    assert [read_turn(f[0]) for f in found] == turns


def test_templates_with_headers_and_those_that_rewrite_history():
    numbered = lambda turns: "BEGIN " + "".join(f"[{r}] {t} [/{r}]\n" for r, t in turns)
    turns = [("user", f"text {i}") for i in range(32)]
    found = list(locate_turns(numbered, iter(turns)))
    assert "".join(f[0] for f in found) == numbered(turns)
    assert [f[0][f[1]:f[2]] for f in found] == [t for _, t in turns]
    last_only = lambda turns: "".join(f"{r}: {t if i == len(turns) - 1 else '...'}\n" for i, (r, t) in enumerate(turns))
    assert [f is None for f in locate_turns(last_only, iter(turns[:3]))] == [False, True, True]


def test_templates_see_every_earlier_turn():
    def strict(turns):
        assert all(role == ("assistant" if i % 2 else "user") for i, (role, _) in enumerate(turns))
        return "".join(f"[{r}] {t}\n" for r, t in turns)

    turns = [("assistant" if i % 2 else "user", f"text {i}") for i in range(50)]
    assert "".join(f[0] for f in locate_turns(strict, iter(turns))) == strict(turns)
    last_twenty = lambda turns: "".join(f"[{r}] {t}\n" for r, t in turns[-20:])
    assert [f is None for f in locate_turns(last_twenty, iter(turns))] == [False] * 20 + [True] * 30


def expected(rows):
    convs = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs.setdefault(conv, []).append((role or "", text or ""))
    out = {}
    for conv, turns in convs.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(loss),
                     hashlib.sha256(loss.encode()).hexdigest(), len(marked_turns(turns)))
    return out


def test_digests(spark, sf_dir):
    rows = [(i % 7, i // 7, "assistant" if i % 2 else "user", t) for i, t in enumerate(TEXTS * 6)]
    rows += [(8, None, None, None), (8, None, "user", "x"), (8, 1, "assistant", "y"), (8, 1, "assistant", "y")]
    made = spark.createDataFrame(rows, SCHEMA).withColumn("position", F.lit(1))
    given = spark.read.parquet(f"{sf_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    for frame, source in ((made, rows), (given, [tuple(r) for r in given.collect()])):
        assert {r.conv_id: tuple(r)[1:] for r in conversation_digests(frame).collect()} == expected(source)
    assert conversation_digests(made.filter(F.lit(False))).count() == 0


def test_offsets_and_loss_mask(spark):
    frame = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(50)], SCHEMA)
    rows = format_turns(frame).orderBy("position").collect()
    whole = "".join(r.formatted for r in rows)
    assert [whole[r.offset + r.text_begin:r.offset + r.text_end] for r in rows if r.in_loss] == [f"t{i}" for i in range(1, 50, 2)]
