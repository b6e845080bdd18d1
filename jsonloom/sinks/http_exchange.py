"""One HTTP request whose body follows only when the server asks for it.

A warehouse front end answers a load with a redirect to the node that will take
the data, and may close the connection while a body is still on its way. So the
headers go first. The body is sent after ``100 Continue``, or when no answer
comes within ``patience`` seconds, as a server may leave that step out. Any other
answer stands, and the body is never sent.
"""

from __future__ import annotations

import http.client
import io
import socket
import ssl
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlsplit

PATIENCE = 5.0


@dataclass
class Response:
    status: int
    headers: dict
    body: str


def connect(url: str, timeout: float) -> socket.socket:
    """A connection to the host of ``url``, encrypted for https."""
    parts = urlsplit(url)
    secure = parts.scheme == "https"
    found = socket.create_connection((parts.hostname, parts.port or (443 if secure else 80)), timeout)
    return ssl.create_default_context().wrap_socket(found, server_hostname=parts.hostname) if secure else found


class _Answer(io.RawIOBase):
    """What a connection sends, the first line included that was read before."""

    def __init__(self, line: bytes, rest):
        self.line, self.rest = line, rest

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data, self.line = (self.line[:len(buffer)], self.line[len(buffer):]) if self.line else (self.rest.read1(len(buffer)), b"")
        buffer[:len(data)] = data
        return len(data)

    def makefile(self, mode: str) -> io.BufferedReader:
        return io.BufferedReader(self)


def _final(line: bytes, stream, method: str) -> Response:
    response = http.client.HTTPResponse(_Answer(line, stream), method=method)
    response.begin()
    return Response(response.status, dict(response.getheaders()), response.read().decode("utf-8", errors="replace"))


def exchange(method: str, url: str, headers: dict, body: bytes, timeout: float, *, patience: float = PATIENCE,
             connection: Callable[[str, float], socket.socket] = connect) -> Response:
    """Send one request and return the final answer; redirects are not followed.

    Raises ``OSError`` or ``HTTPException`` when no answer arrives.
    """
    parts = urlsplit(url)
    target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    lines = {"Host": parts.netloc.rpartition("@")[2], "Content-Length": len(body), "Connection": "close", **headers}
    if any(c in f"{k}{v}" for k, v in lines.items() for c in "\r\n"):
        raise ValueError("a header holds a line break")
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    sock = connection(url, timeout)
    try:
        sock.sendall(f"{method} {target} HTTP/1.1\r\n{head}\r\n".encode("latin-1"))
        stream = sock.makefile("rb")
        sock.settimeout(min(patience, timeout))
        try:
            line = stream.readline()
            while line.split()[1:2] == [b"100"]:
                while stream.readline().strip():
                    pass
                line = b""
            if line:
                sock.settimeout(timeout)
                return _final(line, stream, method)
        except TimeoutError:
            stream = sock.makefile("rb")  # a reader that timed out cannot go on
        sock.settimeout(timeout)
        try:
            sock.sendall(body)
        except OSError:
            # The server stopped listening; it may have said why.
            line = stream.readline()
            if not line:
                raise
            return _final(line, stream, method)
        return _final(b"", stream, method)
    finally:
        sock.close()
