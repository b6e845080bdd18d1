"""The exchange of a bulk load over made-up connections; no socket is opened."""

import http.client
import io

import pytest

from jsonloom.session import Secret
from jsonloom.sinks import stream_load
from jsonloom.sinks.http_exchange import exchange

OK = b'HTTP/1.1 200 OK\r\nContent-Length: 20\r\n\r\n{"Status":"Success"}'
CONTINUE = b"HTTP/1.1 100 Continue\r\nX-Note: go on\r\n\r\n"
REDIRECT = b"HTTP/1.1 307 Temporary Redirect\r\nLocation: http://be.invalid:8040/x\r\nContent-Length: 0\r\n\r\n"


class Connection:
    """Gives ``first`` after the headers and ``last`` after the body; None stands for no answer."""

    def __init__(self, first, last=b"", breaks=False):
        self.first, self.last, self.breaks, self.sent, self.closed = first, last, breaks, [], False

    def sendall(self, data):
        if self.sent and self.breaks:
            self.sent.append(b"")
            raise ConnectionResetError("gone")
        self.sent.append(data)

    def settimeout(self, seconds):
        self.timeout = seconds

    def makefile(self, mode):
        connection = self

        class Stream(io.BytesIO):
            def _more(self):
                if connection.first is None and len(connection.sent) == 1:
                    raise TimeoutError
                if self.tell() == len(self.getvalue()):
                    new = (connection.first if len(connection.sent) == 1 else connection.last) or b""
                    at = self.tell()
                    self.write(new)
                    self.seek(at)

            def readline(self, *size):
                self._more()
                return super().readline(*size)

            def read1(self, size=-1):
                self._more()
                found = super().read1(size)
                connection.last = b"" if found else connection.last
                return found
        return Stream()

    def close(self):
        self.closed = True


def send(connection, body=b"x" * 10):
    answer = exchange("PUT", "http://fe.invalid:8030/api/a/b/_stream_load", {"label": "l"}, body, 60, connection=lambda url, timeout: connection)
    assert connection.closed
    return answer


def test_body_follows_continue():
    c = Connection(CONTINUE, OK)
    answer = send(c)
    assert (answer.status, answer.body) == (200, '{"Status":"Success"}') and c.sent[1] == b"x" * 10
    assert c.sent[0].startswith(b"PUT /api/a/b/_stream_load HTTP/1.1\r\nHost: fe.invalid:8030\r\nContent-Length: 10\r\n")


def test_redirect_and_refusal_take_no_body():
    for first, status in ((REDIRECT, 307), (b"HTTP/1.1 401 Unauthorized\r\nContent-Length: 2\r\n\r\nno", 401)):
        c = Connection(first)
        assert send(c).status == status and len(c.sent) == 1
    assert send(Connection(REDIRECT)).headers["Location"] == "http://be.invalid:8040/x"


def test_silent_server_gets_the_body():
    c = Connection(None, OK)
    assert send(c).status == 200 and len(c.sent) == 2


def test_answer_of_a_server_that_hung_up():
    assert send(Connection(CONTINUE, REDIRECT, breaks=True)).status == 307
    with pytest.raises(ConnectionResetError):
        send(Connection(CONTINUE, b"", breaks=True))
    with pytest.raises(http.client.HTTPException):
        send(Connection(CONTINUE, b""))


def test_load_follows_a_redirect_without_sending_the_body_twice():
    opened = []

    def transport(method, url, headers, body, timeout):
        opened.append(Connection(REDIRECT) if "fe." in url else Connection(CONTINUE, OK))
        return exchange(method, url, headers, body, timeout, connection=lambda url, timeout: opened[-1])

    target = stream_load.StreamLoadTarget("http://fe.invalid:8030", "a", "b", "u", Secret("made-up"), allowed_hosts=("be.invalid",))
    assert stream_load.send(target, "l", b"{}\n", transport) == (200, '{"Status":"Success"}', None)
    assert [len(c.sent) for c in opened] == [1, 2]
