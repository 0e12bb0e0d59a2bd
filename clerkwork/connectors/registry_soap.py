"""Client for the company registry's public SOAP service."""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from clerkwork.connectors import http

TIMEOUT_SECONDS = 30.0

# Names defined by the service's published API.
NAMESPACE = "http://CIS/BIR/PUBL/2014/07"
INTERFACE = "IUslugaBIRzewnPubl"
LOG_IN, LOG_OUT = "Zaloguj", "Wyloguj"
SEARCH = "DaneSzukajPodmioty"
FULL_REPORT = "DanePobierzPelnyRaport"

_ENVELOPE = """<s:Envelope xmlns:s="http://www.w3.org/2003/05/soap-envelope"
 xmlns:a="http://www.w3.org/2005/08/addressing">
<s:Header><a:To>{url}</a:To><a:Action>{namespace}/{interface}/{operation}</a:Action></s:Header>
<s:Body><{operation} xmlns="{namespace}">{arguments}</{operation}></s:Body></s:Envelope>"""


class RegistryError(ConnectionError):
    """Raised when a registry request fails or returns an invalid response."""


@dataclass
class SoapRegistryClient:
    """SOAP client, used as a context manager that logs in on entry and out on exit."""

    url: str
    api_key: str = field(repr=False)
    send: Callable[..., http.HttpResponse] = http.request
    _session_id: str = field(default="", init=False, repr=False)

    def __enter__(self) -> SoapRegistryClient:
        self._session_id = self._call(
            LOG_IN, _to_xml_elements(pKluczUzytkownika=self.api_key)
        )
        if not self._session_id:
            raise RegistryError("the registry refused the API key")
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._post(LOG_OUT, _to_xml_elements(pIdentyfikatorSesji=self._session_id))

    def search(self, nip: str) -> str:
        nip_element = f'<Nip xmlns="{NAMESPACE}/DataContract">{html.escape(nip)}</Nip>'
        return self._call(
            SEARCH, f"<pParametryWyszukiwania>{nip_element}</pParametryWyszukiwania>"
        )

    def report(self, regon: str, name: str) -> str:
        return self._call(
            FULL_REPORT, _to_xml_elements(pRegon=regon, pNazwaRaportu=name)
        )

    def _call(self, operation: str, arguments: str) -> str:
        """Call an operation and extract its result, which arrives as escaped text in a MIME part."""
        response = self._post(operation, arguments)
        match = re.search(rf"<{operation}Result\b[^>]*?(?:/>|>([^<]*))", response.body)
        if not response.ok or match is None:
            raise RegistryError(
                f"{operation} failed with status {response.status}: {response.body}"
            )
        return html.unescape(match[1] or "")

    def _post(self, operation: str, arguments: str) -> http.HttpResponse:
        envelope = _ENVELOPE.format(
            url=html.escape(self.url),
            namespace=NAMESPACE,
            interface=INTERFACE,
            operation=operation,
            arguments=arguments,
        )
        headers = {
            "Content-Type": "application/soap+xml; charset=utf-8",
            "sid": self._session_id,
        }
        return self.send(self.url, TIMEOUT_SECONDS, envelope, headers)


def _to_xml_elements(**values: str) -> str:
    return "".join(
        f"<{name}>{html.escape(value)}</{name}>" for name, value in values.items()
    )
