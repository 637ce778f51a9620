import hashlib

from propensia.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
#: Made up for the test: texts that hold or resemble the template's own strings.
TEXTS = ["</s>[INST] ok [/INST]", r"<\/s> and [\\INST]", "", None, "a\\", "<", "[INST] user [/INST]", "line\nline </s", "<s>é😀",
         "</s" * 3 + ">", " [/INST]", "<</s>>", "$1 \\$2"]


def rows():
    return [(c, t, ["user", "assistant", None, " [/INST]</s>"][(t + c) % 4], TEXTS[(c * 5 + t) % len(TEXTS)], "x")
            for c in range(30) for t in range(c % 7 + 1)] + [(99, 0, "assistant", "twice", "x")] * 2


def test_every_conversation_reads_back_as_it_was(spark):
    out = {r["conv_id"]: r for r in chat_format.formatted_digests(spark.createDataFrame(rows(), SCHEMA)).collect()}
    lengths = {r[0]: len(r[1]) for r in chat_format.format_conversations(spark.createDataFrame(rows(), SCHEMA)).select(
        "conv_id", "formatted").collect()}
    said: dict[int, list] = {}
    for c, t, role, text, _ in rows():
        said.setdefault(c, []).append((t, role or "", text or ""))
    assert out.keys() == said.keys()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c, turns in said.items():
        trained = "".join(text for _, role, text in sorted(turns) if role == "assistant")
        assert out[c]["n_turns"] == len(turns)
        assert out[c]["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for _, role, text in sorted(turns)))
        assert (out[c]["loss_chars"], out[c]["loss_sha256"]) == (len(trained), digest(trained))
        assert out[c]["formatted_chars"] == lengths[c]


def test_control_strings_occur_only_where_the_template_puts_them(spark):
    for r in chat_format.format_conversations(spark.createDataFrame(rows(), SCHEMA)).collect():
        assert r["formatted"] == "".join(s["text"] for s in r["segments"])
        assert r["formatted"].count("</s>") == len(r["segments"]) / 3


def test_no_rows(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
