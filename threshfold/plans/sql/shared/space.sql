\s\x0b\x{85}\p{Z}
