from quarry.llm import licenses

HEADER = """# This {0} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {1}General Public License as published
# by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""


def test_notices_wrapped_over_lines(documents):
    prose = "The mill stood by the river.\nIts wheel was released under the bridge,\nand the owner lost the license for version two."
    texts = [HEADER.format("program", ""), HEADER.format("library", "Lesser "), HEADER.format("program", "Affero "),
             "Released under the MIT License\n" + HEADER.format("program", "") + "\n#\n# Copyright by the authors.", prose,
             "\n".join(["The river ran on and the wheel of the old mill turned."] * 30) + "\n\n" + HEADER.format("program", "")]
    rows = licenses.find_licenses(documents(texts)).collect()
    found = {i: {r.line: r.family for r in rows if r.doc_id == i} for i in range(len(texts))}
    assert found[0] == dict.fromkeys((1, 2, 3), "GPL")
    assert found[1] == dict.fromkeys((1, 2, 3), "LGPL")
    assert found[2] == dict.fromkeys((1, 2, 3), "AGPL")
    assert found[3] == {1: "MIT", 2: "GPL", 3: "GPL", 4: "GPL", 7: "unknown"}
    assert found[4] == {3: "unknown"}
    assert found[5] == dict.fromkeys((32, 33, 34), "GPL")
