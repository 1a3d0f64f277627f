"""Invented texts for the tests: empty, blank, unusual and very long ones, near and exact copies."""

LONG = " ".join(f"word{i % 977}" for i in range(30_000))
BASE = " ".join(f"common{i}" for i in range(120))
TEXTS = [None, "", "  \n ", "one", "Two words", "a b c d e", "A B C D E", BASE, BASE + " end", BASE, LONG, LONG + " x",
         "é漢😀 ﬁ 12.5% it's", "tab\tand  two spaces "]
