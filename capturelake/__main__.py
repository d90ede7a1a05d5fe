from capturelake.cli import main

main()
