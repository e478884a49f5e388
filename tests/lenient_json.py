"""A small lenient JSON reader for checking document jobs.

Accepts object names that are double-quoted, single-quoted or bare
identifiers, and single-quoted strings; rejects repeated names in any
object and anything after the value.  Used only by the tests.
"""

from __future__ import annotations

import json
import re

_WS = " \t\n\r"
_NUM = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_IDENT = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")


class Bad(ValueError):
    pass


def loads(text: str):
    p = _Parser(text)
    p.ws()
    v = p.value()
    p.ws()
    if p.i != len(text):
        raise Bad("text after the value")
    return v


class _Parser:
    def __init__(self, s):
        self.s, self.i = s, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def peek(self):
        if self.i >= len(self.s):
            raise Bad("end of text")
        return self.s[self.i]

    def value(self):
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return self.string()
        for word, v in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return v
        m = _NUM.match(self.s, self.i)
        if not m:
            raise Bad("unexpected character")
        self.i = m.end()
        t = m.group(0)
        return json.loads(t)

    def string(self):
        q = self.s[self.i]
        if q == '"':
            # reuse the strict decoder for escapes
            dec = json.JSONDecoder()
            v, end = dec.raw_decode(self.s, self.i)
            if not isinstance(v, str):
                raise Bad("not a string")
            self.i = end
            return v
        j = self.i + 1
        out = []
        while True:
            if j >= len(self.s):
                raise Bad("unterminated string")
            ch = self.s[j]
            if ch == "\\":
                out.append(json.loads('"' + self.s[j:j + 2].replace("\\'", "'") + '"') if self.s[j + 1] != "'" else "'")
                j += 2
                continue
            if ch == "'":
                self.i = j + 1
                return "".join(out)
            out.append(ch)
            j += 1

    def name(self):
        c = self.peek()
        if c in "\"'":
            return self.string()
        m = _IDENT.match(self.s, self.i)
        if not m:
            raise Bad("bad name")
        self.i = m.end()
        return m.group(0)

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return out
        while True:
            self.ws()
            k = self.name()
            if k in out:
                raise Bad("repeated name")
            self.ws()
            if self.peek() != ":":
                raise Bad("missing colon")
            self.i += 1
            self.ws()
            out[k] = self.value()
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise Bad("missing comma")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return out
        while True:
            self.ws()
            out.append(self.value())
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "]":
                return out
            if c != ",":
                raise Bad("missing comma")
