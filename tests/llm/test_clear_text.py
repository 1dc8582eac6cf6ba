from quarry.llm import quality


def test_frequent_lines_leave_the_text(documents):
    own = [" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(20)) for i in range(600)]
    # A line of 25 documents is furniture in a host of 600, too.
    texts = [f"Home | About 7\n{t}\n  home | about 8" if i < 25 else t for i, t in enumerate(own)] + ["HOME | ABOUT 1", None]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(texts), min_words=1).collect()}
    assert [rows[i].clear_text for i in range(602)] == [*own, "", None]
    assert all(rows[i].kept and rows[i].removed_chars == (14 if i < 25 else 0) for i in range(600))
    assert not rows[600].kept and not rows[600].base_failed
