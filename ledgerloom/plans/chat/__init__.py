"""Process the event queue of a fleet of chat bots: messages, commands and their responses, contacts, and a dice game."""
