"""Writers: warehouse tables, HTTP bulk loads and topics."""
