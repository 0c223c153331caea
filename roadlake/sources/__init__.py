"""Where messages come from and go to, and how the project's tables are found."""

from roadlake.sources.tables import Tables
from roadlake.sources.transport import FileTransport, KafkaTransport, MessageTable, Transport

__all__ = ["Tables", "Transport", "KafkaTransport", "FileTransport", "MessageTable"]
