"""Result tables that Structured Streaming updates as files arrive in a landing directory.

Revisions and duplicates can arrive years late, so no stream uses a watermark or drops late rows.
"""
