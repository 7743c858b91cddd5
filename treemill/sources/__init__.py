"""Readers for warehouse tables and for folders of XML files of any size."""
